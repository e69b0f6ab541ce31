"""DataFrame transformations. Their results are persisted by `plans`.

Most are lazy. Those that iterate or join with a lookup of unknown size eagerly write intermediate
results to the shared directory (`sources.scratch.materialize`).

`raw` refers to lines as loaded, with string values. `facts` refers to typed lines with the five
derived columns, as returned by `cleaning.clean_shipments` and `cleaning.add_derived_columns`.
"""
