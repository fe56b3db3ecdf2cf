"""orderlens: order reporting for a blog-style shop database, on Spark.

The shop keeps orders as posts, their attributes as key-value rows, staff
notes with the sales-channel code in a side table, and the product catalog
in a stock table.  This package turns those tables into spreadsheet-ready
reports (by product, by sales channel, by brand), keeps exported reports
current from a change feed, and audits the data the reports depend on.

Every job is a DataFrame-to-DataFrame function planned by Catalyst; nothing
is collected on the driver.
"""

from orderlens.sources.tables import ShopTables

__all__ = ["ShopTables"]
