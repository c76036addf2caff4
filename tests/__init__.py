import os

import pytest

# The brute-force models solve small linear systems, where extra NumPy threads would only contend with Spark's.
os.environ.setdefault("OMP_NUM_THREADS", "1")
pytest.register_assert_rewrite("tests.support")
