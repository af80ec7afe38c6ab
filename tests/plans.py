"""Helpers for inspecting the scans and shuffles in Spark's executed physical plans."""

import re
from contextlib import contextmanager


def walk_plan(plan):
    """Yield the nodes of an executed plan in pre-order, descending into AQE query stages."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from walk_plan(plan.children().apply(index))


def find_executed_nodes(df, prefix):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return [node for node in walk_plan(plan) if node.nodeName().startswith(prefix)]


def get_metric(node, name):
    return node.metrics().apply(name).value()


def get_scanned_table(scan):
    """Return the name of the warehouse table a scan reads, or None for any other source."""
    paths = scan.relation().location().rootPaths().mkString(",")
    return next(iter(re.findall(r"write_id=\d+-\w+-(\w+)", paths)), None)


def find_table_scans(dfs, table):
    """Execute the DataFrames that read a warehouse table and return their scans of it."""
    matching_dfs = (
        df for df in dfs if any(f"-{table}/" in path for path in df.inputFiles())
    )
    scans = (
        scan for df in matching_dfs for scan in find_executed_nodes(df, "Scan parquet")
    )
    return [scan for scan in scans if get_scanned_table(scan) == table]


def get_shuffled_tables(df):
    """Return the warehouse tables that are scanned upstream of a shuffle."""
    upstream = (
        node
        for shuffle in find_executed_nodes(df, "Exchange")
        for node in walk_plan(shuffle)
    )
    return {
        get_scanned_table(node)
        for node in upstream
        if node.nodeName().startswith("Scan parquet")
    }


@contextmanager
def recorded_writes(monkeypatch, spark):
    """Record every DataFrame that is written within the block."""
    written_dfs = []
    writer_cls = type(spark.range(0).write)

    def make_spy(write):
        def spy(self, *args, **kwargs):
            written_dfs.append(self._df)
            return write(self, *args, **kwargs)

        return spy

    with monkeypatch.context() as patch:
        for method in ("parquet", "saveAsTable"):
            patch.setattr(writer_cls, method, make_spy(getattr(writer_cls, method)))
        yield written_dfs


@contextmanager
def recorded_actions(monkeypatch, spark):
    """Record every DataFrame that is written, collected or counted within the block."""
    df_cls = type(spark.range(0))

    def make_spy(action):
        def spy(self):
            executed_dfs.append(self)
            return action(self)

        return spy

    with recorded_writes(
        monkeypatch, spark
    ) as executed_dfs, monkeypatch.context() as patch:
        for method in ("collect", "count"):
            patch.setattr(df_cls, method, make_spy(getattr(df_cls, method)))
        yield executed_dfs


def get_scan_columns(dfs, path_suffix):
    """Return the columns read by each Parquet scan whose path ends with ``path_suffix``."""
    nodes = (n for df in dfs for n in walk_plan(df._jdf.queryExecution().sparkPlan()))
    return [
        set(node.requiredSchema().fieldNames())
        for node in nodes
        if node.nodeName().startswith("Scan parquet")
        and node.relation().location().rootPaths().mkString(",").endswith(path_suffix)
    ]
