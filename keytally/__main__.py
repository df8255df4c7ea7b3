import sys

from keytally.cli import main

sys.exit(main())
