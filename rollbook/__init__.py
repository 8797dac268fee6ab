"""Rollbook: audit self-service account sign-ups with Spark.

Daily sign-up files are ingested into a versioned ledger, reviewers add their lookup results, and
rules recommend an action for each account.
"""

import sys

from pyspark import cloudpickle

from rollbook.policy import Policy, Profile

__all__ = ["Policy", "Profile"]

# Pickle by value so the few Python functions that run on executors are serialized with the task
# and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
