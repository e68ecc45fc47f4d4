"""sevlane: road-accident severity classification as Spark DataFrame jobs.

The package curates raw accident reports, derives the additive risk score and
its severity rule, draws exact stratified splits and folds, standardises
features, trains a random forest, an RBF-kernel SVM and a ReLU network on
Spark, evaluates them with per-class reports, and scores JSON requests in
batch or with Structured Streaming.

Modules:

- ``schema``: the accident schema, feature domains and display lookups.
- ``functions``: column expressions (seeded hashing, domain tests, JSON ints).
- ``sources``: declared-schema readers and writers (CSV, JSON reports, bundles).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``models``: the three estimators and the model bundle.
- ``plans``: whole jobs (ingest, dataset generation, training, batch scoring).
- ``streaming``: Structured Streaming jobs over request and report streams.
"""

__version__ = "0.1.0"
