"""Statistics, curves, encoders, models and their reports, as DataFrame operations.

* ``stats``    - column profile, correlation matrix, approximate quantiles
* ``running``  - running totals over a global order, computed range by range
* ``curves``   - exact ROC / precision-recall / threshold tables, AUC, down-sampled ROC
* ``encoding`` - category levels and indexes, feature assembly, complete rows
* ``linear``   - elastic-net linear and logistic regression and their reports
* ``trees``    - decision trees, random forests, node tables, exact depth-one split
* ``cluster``  - k-means and per-group k-means
* ``pca``      - principal components, explained variance, projection
* ``tuning``   - grid-search reports
"""
