"""recwright: context-aware recommendation data jobs on Spark DataFrames.

Every public function takes and returns DataFrames.  The sub-packages are

* ``functions`` - column expressions: seeded hashing, calendar context, encoders;
* ``operators`` - table operators: pruning, id dictionaries, splits, negative
  sampling, ranking, metrics, batch scoring, training and profiles;
* ``sources`` - readers and writers for the exchange formats;
* ``plans`` - end-to-end jobs bound to a folder of input tables;
* ``streaming`` - incremental jobs on Structured Streaming.
"""

__version__ = "0.1.0"
