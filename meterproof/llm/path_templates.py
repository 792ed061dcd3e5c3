"""A tree of path templates for each host, grown level by level with built-in functions only.

Segments that look like numbers or identifiers, and those that few pages share, become wildcards.
Sibling branches whose labels do not tell them apart are merged, together with all below them. A
template's purity is its share of bad pages, smoothed towards that of its parent's other pages. So
no label counts twice, however deep its template lies.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.operators.skew import skew_aware_join
from meterproof.sources.scratch import materialize

_COUNT_COLUMNS = ("n_pages", "n_labelled", "n_bad")
_HEX_ID_PATTERN = (
    r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"
)


@dataclass(frozen=True)
class TreeSettings:
    """How templates are formed and judged.

    A segment is variable unless ``min_pages`` share it. A branch is like its parent if its share of
    bad pages is within ``z_limit`` standard errors of the parent's. The others are merged within
    each of ``n_bands`` ranges of that share, which are equally wide on the arcsine scale.
    Smoothing adds ``prior_weight`` pages of the prior purity, and a template is rejected from
    ``reject_from``. Paths are followed to their ends, unless a ``max_depth`` is given: the last of
    that many levels then takes all the rest of a path as one segment.
    """

    min_pages: int = 5
    z_limit: float = 2.58
    n_bands: int = 5
    prior_weight: float = 5.0
    reject_from: float = 0.7
    max_depth: int | None = None


def path_shape(path: Column) -> Column:
    """A path with ``{id}`` for each long hexadecimal identifier and ``{n}`` for each number."""
    return F.regexp_replace(
        F.regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def learn_templates(
    pages: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """``host, shape, template, purity`` for the distinct shapes among ``host, shape, is_bad``.

    ``is_bad`` is null for pages without a label. Hosts are smoothed towards the whole table.
    """
    tallies = [
        "count(*) AS n_pages",
        "count(is_bad) AS n_labelled",
        "count_if(is_bad) AS n_bad",
    ]
    segments = F.split(F.expr("substr(shape, 2)"), "/", settings.max_depth or -1)
    shapes = pages.groupBy("host", "shape").agg(*map(F.expr, tallies))
    shapes = materialize(shapes.withColumn("segments", F.array_remove(segments, "")))
    n_bad, n_labelled = shapes.selectExpr("sum(n_bad)", "sum(n_labelled)").first()
    overall = F.lit(((n_bad or 0) + 1) / ((n_labelled or 0) + 2))

    hosts = _sum_counts_by(shapes, "host").select("host", _node_stats(overall))
    roots = {"node": F.xxhash64("host"), "template": F.lit("")}
    steps = [
        materialize(
            skew_aware_join(shapes, materialize(hosts), "host").withColumns(roots)
        )
    ]
    goes_on = F.get("segments", 0).isNotNull()
    while not (unfinished := steps[-1].filter(goes_on)).isEmpty():
        steps.append(materialize(_descend_to_children(unfinished, settings)))
    shapes = reduce(DataFrame.unionByName, steps).filter(~goes_on)
    template = F.expr("if(template = '', '/', template) AS template")
    return shapes.select(
        "host", "shape", template, _smoothed_purity(settings).alias("purity")
    )


def _descend_to_children(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move each shape from its ``node`` to the merged child that its ``segments`` lead to."""
    shapes = _split_next_branch(shapes, settings)
    branches = _sum_counts_by(shapes, "node", "evidence", "branch")
    branches = materialize(branches.withColumn("kind", _branch_class(settings)))
    names = [F.count("*").alias("n_branches"), F.min("branch").alias("first")]
    merged = branches.groupBy("node", "evidence", "kind").agg(
        *_sum_count_exprs(), *names
    )
    name = F.expr(
        "CASE WHEN n_branches = 1 THEN first WHEN kind < 0 OR first = '*' THEN '*' "
        "ELSE concat('{', first, ',...}') END AS name"
    )
    evidence = _node_stats(
        prior=_smoothed_purity(settings, F.col("n_bad"), F.col("n_labelled"))
    )
    child = F.struct(F.xxhash64("node", "kind").alias("node"), evidence, name).alias(
        "child"
    )
    children = skew_aware_join(
        branches, merged.select("node", "kind", child), ["node", "kind"]
    )
    children = materialize(children.select("node", "branch", "child"))

    moved = {name: F.coalesce(f"child.{name}", name) for name in ("node", "evidence")}
    moved["template"] = F.concat_ws("/", "template", "child.name")
    joined = skew_aware_join(shapes, children, ["node", "branch"], "left")
    return joined.withColumns(moved).drop("branch", "child")


def _split_next_branch(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Cut each shape's next ``branch`` off its ``segments``.

    A run of levels at which the shapes of a node neither part nor end is one branch. Taking them
    singly would give the same template and purity, at the cost of a pass for each.
    """
    # An empty segment marks the end of a path, and an empty ``sole`` branch the end of a run.
    placed = F.posexplode(F.array_append("segments", "")).alias("level", "segment")
    counts = _sum_counts_by(
        shapes.select("node", *_COUNT_COLUMNS, placed), "node", "level", "segment"
    )
    literal = (
        f"if(segment = '' OR n_pages >= {settings.min_pages}, segment, '*') AS literal"
    )
    ahead = materialize(counts.selectExpr("node", "level", literal).distinct())

    sole = F.expr("if(count(*) = 1, min(literal), '') AS sole")
    in_order = F.expr("sort_array(collect_list(struct(level, sole))).sole AS soles")
    runs = ahead.groupBy("node", "level").agg(sole).groupBy("node").agg(in_order)
    runs = runs.withColumn("stride", F.expr("int(array_position(soles, '')) - 1"))
    runs = runs.selectExpr(
        "node", "stride", "array_join(slice(soles, 1, stride), '/') AS run"
    )
    shapes = skew_aware_join(
        shapes, materialize(runs.filter("stride > 1")), "node", "left"
    )

    popular = ahead.filter("level = 0").selectExpr(
        "node", "literal AS segment", "literal"
    )
    shapes = shapes.withColumn("segment", F.get("segments", 0))
    shapes = skew_aware_join(shapes, popular, ["node", "segment"], "left")
    taken = {
        "branch": F.expr("coalesce(run, literal, '*')"),
        "segments": F.expr("slice(segments, coalesce(stride, 1) + 1, size(segments))"),
    }
    return shapes.withColumns(taken).drop("run", "stride", "literal", "segment")


def _branch_class(settings: TreeSettings) -> Column:
    """-1 for a branch that is like its parent, else the band that its share of bad pages is in."""
    rate = "(evidence.n_bad / greatest(evidence.n_labelled, 1))"
    error = f"sqrt(n_labelled * {rate} * (1 - {rate}))"
    is_alike = F.expr(
        f"abs(n_bad - n_labelled * {rate}) <= {settings.z_limit} * {error}"
    )
    angle = F.expr("asin(sqrt(n_bad / n_labelled)) / asin(1)")
    band = F.least(F.floor(angle * settings.n_bands), F.lit(settings.n_bands - 1))
    return F.when(is_alike, -1).otherwise(band)


def _node_stats(prior: Column) -> Column:
    """What is known of a node: its labels, and the purity that one would expect without them."""
    return F.struct("n_bad", "n_labelled", prior.alias("prior")).alias("evidence")


def _smoothed_purity(
    settings: TreeSettings, less_bad: Column | int = 0, less: Column | int = 0
) -> Column:
    """A node's smoothed share of bad pages, leaving out ``less`` of its labels."""
    n_bad = (
        F.col("evidence.n_bad")
        - less_bad
        + settings.prior_weight * F.col("evidence.prior")
    )
    return n_bad / (F.col("evidence.n_labelled") - less + settings.prior_weight)


def _sum_counts_by(shapes: DataFrame, *keys: str) -> DataFrame:
    return shapes.groupBy(*keys).agg(*_sum_count_exprs())


def _sum_count_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
