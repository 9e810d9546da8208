"""fathom: tabular machine-learning analyses as Spark DataFrame jobs.

An analysis is a playbook of steps (data-load, cleaning, classification,
regression, clustering, visualize).  Each step is a DataFrame function in
this package; the playbook plans in :mod:`fathom.plans` chain them, store
each step's table in the ``<database>/analysis-<id>/<folder>-<step>``
layout and record a lineage document for every stored table.
"""

__version__ = "0.1.0"

# Functions this package runs inside Python workers (grouped pandas solves,
# vectorized UDFs) are shipped by value, so executors need not have the
# package installed.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
