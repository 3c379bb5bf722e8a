"""Generic DataFrame operators used by the jobs in ``relworks.plans``."""
