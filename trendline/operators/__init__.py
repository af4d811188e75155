"""DataFrame operators.

* ``reshape``       projections, date filters, wide/long reshaping, raw-trends shape
* ``analytics``     keyword means, totals, shares, ranks, peaks, key figures, previews
* ``cleaning``      raw-to-silver cleaning and its column steps
* ``quality``       quality rules, reports and scorecards
* ``interest``      interest series and daily counts from a search log
* ``related``       session co-occurrence, related-query scores, top-n, stacking lists
* ``dedupe``        first delivery per id in an at-least-once log
* ``request_scope`` which searches each logged trend request covered
"""
