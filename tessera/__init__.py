"""tessera: tabular statistics and machine learning on Spark DataFrames.

The package reads raw delimited, space-aligned and vector text lines, cleans
and encodes columns, profiles them, and fits, scores and evaluates linear and
logistic regression, decision trees, random forests, k-means and principal
component analysis.  Every report is a DataFrame so it can be queried, joined
or stored like any other table.

Layout:

* ``sources``   - line tables, parsers for delimited / aligned / vector text,
                  quarantine tables and sinks.
* ``functions`` - column expressions shared by parsers and jobs.
* ``operators`` - statistics, curves, encoders, models and their reports.
* ``plans``     - end-to-end jobs over the project tables.
* ``streaming`` - Structured Streaming versions of the ingest and scoring jobs.
* ``cli``       - run one job from the command line.
"""

__version__ = "0.1.0"
