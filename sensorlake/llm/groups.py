"""Group duplicates by computing connected components over links between distinct items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from sensorlake.operators.graph import connected_components
from sensorlake.operators.skew import join_group_totals
from sensorlake.sources.storage import materialize


def with_connected_components(
    items: DataFrame, item_col: str, edges: DataFrame
) -> DataFrame:
    """Add each item's ``group`` (the minimum reachable item) and that group's ``component_id``.

    Each item represents a set of exact duplicates whose minimum row id is ``first_id``. The
    component id is the minimum ``first_id`` in the group. Only items with edges enter the graph.
    """
    roots = connected_components(edges).toDF(item_col, "group")
    linked_items = materialize(roots.join(items.select(item_col, "first_id"), item_col))
    component_ids = linked_items.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labels = join_group_totals(linked_items.drop("first_id"), component_ids, ["group"])
    return items.join(labels, item_col, "left").withColumns(
        {
            "group": coalesce("group", item_col),
            "component_id": coalesce("component_id", "first_id"),
        }
    )
