"""DataFrame-to-DataFrame transformations of feed messages, trades, candles and quotes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

# Writes a DataFrame to reliable storage and returns it with its lineage truncated, e.g. ``Workspace.pin``.
# Operators have no access to storage paths, so those that iterate or reuse a result take one as an argument.
Materializer = Callable[[DataFrame], DataFrame]
