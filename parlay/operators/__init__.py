"""DataFrame -> DataFrame steps shared by the jobs in :mod:`parlay.plans`."""
