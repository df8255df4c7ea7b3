import random
from collections import Counter

import numpy as np

from keytally.llm.fingerprints import SAMPLES, fingerprint, likeness


def test_likeness_estimates_weighted_jaccard(spark):
    rng = random.Random(9)
    rows, expected = [], []
    for i in range(200):
        a = rng.choices([f"w{k}" for k in range(60)], k=80)
        b = a[: rng.randrange(80)] + rng.choices([f"v{k}" for k in range(60)], k=30)
        rows.append((i, " ".join(a), " ".join(b)))
        expected.append((Counter(a) & Counter(b)).total() / (Counter(a) | Counter(b)).total())
    rows += [(200, "Same  text", "same text"), (201, None, " "), (202, "", "x"), (203, "x " * 90_000, "x")]
    df = spark.createDataFrame(rows, "id int, a string, b string").select("id", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    found = [r[0] for r in df.orderBy("id").select(likeness("a", "b")).collect()]
    error = np.array(found[:200]) - expected
    assert abs(error.mean()) < 0.01 and error.std() < 1.2 * 0.5 / SAMPLES**0.5
    assert found[200:203] == [1, 1, 0] and found[203] < 0.1
