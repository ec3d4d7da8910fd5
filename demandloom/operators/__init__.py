"""DataFrame transformations that neither read nor write tables.

Demand data uses the following layouts, all keyed by ``product_name`` and ``customer_name``:

* lines: any rows with a ``month`` and a ``qty``, such as order lines or spreadsheet cells;
* panel: one row per series and ``month``, with ``qty``;
* histories: one row per series, with its own ascending ``months`` and their ``quantities``;
* matrix: one row per series, with ``quantities`` over months that all series share.
"""
