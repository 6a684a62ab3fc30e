"""Relational building blocks shared by the jobs in ``lodestar.plans`` and ``lodestar.streaming``."""
