"""DataFrame -> DataFrame building blocks.

* ``etl``            raw export to curated tables
* ``fact``           order-line profitability fact (conform, allocate, cost)
* ``filters``        dashboard filters, date bounds and filter choices
* ``kpis``           header figures and order rollups
* ``products``       product and category views
* ``customers``      buyer views
* ``warehouses``     warehouse views
* ``reviews``        review views
* ``marketing``      spend and cost per order
* ``timeseries``     daily, weekly and monthly series, Pareto
* ``distributions``  histograms and box statistics
* ``ordering``       distributed ranks, running totals and top-n
* ``grouping``       several groupings of one input in one pass
* ``joins``          dimension joins that split off hot keys
"""
