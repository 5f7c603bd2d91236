"""cashtrail: order-to-cash exception analytics on Spark.

The library reads permissive all-text extracts of an order-to-cash chain
(customers, contracts, products, orders, order lines, shipments, invoices,
payments), types them and flags quality problems (staging), enforces keys and
relationships (core), detects ten deterministic financial and fulfilment
exceptions, scores them into cases, measures how exceptions concentrate,
simulates and merges outcomes, and evaluates the detector against a planted
answer key.  Every step is a DataFrame transformation built from Spark's
built-in functions so Catalyst can prune, push down and plan it.
"""

from cashtrail.params import RunParams

__all__ = ["RunParams"]
