"""montelake: layered Monte Carlo estimation pipelines on Spark.

Sample and estimate, land results in a bronze layer, refine them into silver,
publish them to a serving database, and audit the runs, tasks and lake commits
around them. Every operator is a plain DataFrame function planned by Catalyst.
"""

__version__ = "0.1.0"
