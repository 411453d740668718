"""Multi-step jobs: the transactional load, the table store and runnable jobs."""
