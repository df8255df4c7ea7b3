"""Intermediate results of the corpus operators, kept in the cluster's shared work folder."""

from keytally.sinks.work import materialize

__all__ = ["materialize"]
