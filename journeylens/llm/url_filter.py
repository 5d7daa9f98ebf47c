"""Filter URLs with explicit allow/block rules, falling back to path templates learned per host."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeylens.llm.tasks import Columns, map_groups
from journeylens.llm.texts import ascii_lower
from journeylens.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from journeylens.sources.frames import materialize, union_all

# Keywords associated with gambling, drugs, pornography or link farming.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Regexes for the variable parts of a path, mapped to their placeholders.
_PLACEHOLDER_PATTERNS = {
    r"(?i)\b[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\b": "{id}",
    r"(?i)\b[0-9a-f]{16,}\b": "{id}",
    r"[0-9]+": "{n}",
}
_WILDCARD = "*"
_MAX_NAMES_SHOWN = 8
_SYMBOL_RUN_THRESHOLD = 10
_MAX_TASK_SEGMENTS = 2**21
_COUNT_COLUMNS = ("pages", "labelled", "bad")
_NODE_KEYS = ["host", "template"]
_SIBLING_KEYS = [*_NODE_KEYS, "is_folder"]
_CLASS_KEYS = [*_SIBLING_KEYS, "is_wildcard", "labelled", "bad"]
_CLASS_CHILD_SCHEMA = (
    "host string, template string, is_folder boolean, is_wildcard boolean, labelled long, bad long, "
    "child string, child_purity double"
)
_SHAPE_TEMPLATE_SCHEMA = (
    "host string, shape array<string>, template string, purity double"
)


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        in_domain = (F.col("host") == self.host) | F.col("host").endswith(
            f".{self.host}"
        )
        return in_domain & F.col("path").startswith(self.path)


class Branch(NamedTuple):
    """Sibling path segments under one node, with their total, ``labelled`` and ``bad`` page counts.

    Counts are summed over ``siblings`` segments. ``segments`` holds at least the ones needed to build the name.
    """

    segments: tuple[str, ...]
    pages: int
    labelled: int
    bad: int
    siblings: int = 1

    @property
    def name(self) -> str:
        names = sorted(segment.removesuffix("/") for segment in self.segments)
        joined_names = ",".join(
            names[:_MAX_NAMES_SHOWN] + ["..."] * (len(names) > _MAX_NAMES_SHOWN)
        )
        pattern = (
            _WILDCARD
            if _WILDCARD in names
            else joined_names if len(names) == 1 else f"{{{joined_names}}}"
        )
        return pattern + "/" * self.segments[0].endswith("/")


@dataclass(frozen=True)
class TemplateTree:
    """Builds a tree of path templates for each host, level by level, to the full depth of every path.

    Numbers and hexadecimal ids become placeholders. A segment with fewer than ``min_pages`` pages becomes a wildcard,
    regardless of host size. Sibling branches and their subtrees are merged unless the G-statistic of their labels
    exceeds ``max_g_statistic``. Folders merge only with folders, and pages with pages. A template's *purity* is its
    bad-label rate, smoothed towards its parent's purity with ``smoothing`` pseudo-counts. Templates with a purity of
    at least ``min_purity`` are blocked.

    The subtree of a node with up to ``max_task_shapes`` path shapes is built in one task, which avoids a pass per
    segment for a few very long paths. Larger nodes are first split across tasks. Both approaches give the same result.
    """

    min_pages: int = 5
    max_g_statistic: float = 6.63
    smoothing: float = 2.0
    min_purity: float = 0.8
    max_task_shapes: int = 2**14

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule], is_bad: Column
    ) -> DataFrame:
        """Classify each (``page_id``, ``url``) row, returning its ``host``, ``path``, longest matching ``rule``,
        ``verdict``, ``template`` and template ``purity``.

        Labels come from the matching rule, falling back to ``is_bad``, which is null when unknown (e.g. for an
        unfetched page). Ties in rule length go to the first rule listed. A URL that is null or has no ``://`` gets
        an empty host and path. Duplicate rows are each counted and classified, other columns are ignored, and empty
        input gives an empty result.
        """
        host = ascii_lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
        path = F.regexp_extract("url", r"://[^/?#]*([^?#]*)", 1)
        url_parts = [
            F.coalesce(part, F.lit("")).alias(name)
            for name, part in (("host", host), ("path", path))
        ]
        with_rule = pages.select(
            "page_id", *url_parts, is_bad.alias("is_bad")
        ).withColumn("ruling", _longest_matching_rule(rules))
        label = F.coalesce(F.col("ruling.verdict") == "block", "is_bad").alias("is_bad")
        urls = materialize(
            with_rule.select(
                "page_id", "host", "path", "ruling.*", label, self._shape()
            ),
            "urls",
        )

        with_template = urls.join(self.templates(urls), ["host", "shape"], "left")
        template_verdict = F.when(
            F.col("purity") >= self.min_purity, "block"
        ).otherwise("allow")
        verdict = F.coalesce("verdict", template_verdict).alias("verdict")
        return with_template.select(
            "page_id", "host", "path", "rule", verdict, "template", "purity"
        )

    def templates(self, urls: DataFrame) -> DataFrame:
        """Return the ``template`` and ``purity`` for each ``host`` and ``shape`` in the materialized ``urls``."""
        counts = [
            F.count("*").alias("pages"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        ]
        shapes = materialize(urls.groupBy("host", "shape").agg(*counts), "url-shapes")
        global_stats = shapes.agg(
            *_sum_counts(), F.ceil(F.avg(F.size("shape"))).alias("mean_depth")
        ).first()
        purity = (
            F.col("bad")
            + self.smoothing * (global_stats.bad or 0) / (global_stats.labelled or 1)
        ) / (F.col("labelled") + self.smoothing)
        roots = shapes.groupBy("host").agg(*_sum_counts())
        roots = roots.select("host", F.lit("/"), purity).toDF(
            "host", "template", "purity"
        )

        pending = shapes.join(
            broadcast_if_small(materialize(roots, "url-hosts")), "host"
        )
        small_node_dfs, completed_dfs, depth = [], [], 0
        while True:
            pending = pending.withColumn(
                "rest", F.slice("shape", depth + 1, F.size("shape"))
            )
            large_nodes = self._large_nodes(pending)
            if large_nodes.isEmpty():
                break
            large_nodes = broadcast_if_small(large_nodes)
            small_node_dfs.append(pending.join(large_nodes, _NODE_KEYS, "anti"))
            next_level = materialize(
                self._descend(pending.join(large_nodes, _NODE_KEYS, "semi"), depth),
                "url-level",
            )
            depth += 1
            completed_dfs.append(
                next_level.filter(F.size("shape") == depth).drop(*_COUNT_COLUMNS)
            )
            pending = next_level.filter(F.size("shape") > depth)
        subtrees = map_groups(
            union_all([*small_node_dfs, pending]),
            _NODE_KEYS,
            [],
            self._grow_subtree,
            _SHAPE_TEMPLATE_SCHEMA,
        )
        completed_dfs.append(materialize(subtrees, "url-subtrees"))
        return broadcast_if_small(
            union_all(completed_dfs),
            MAX_BROADCAST_ROWS // (global_stats.mean_depth or 1),
        )

    def _shape(self) -> Column:
        """Substitute placeholders and split the path into segments. Folder segments keep their trailing slash."""
        path = F.regexp_replace(F.btrim("path", F.lit("/")), r"[*{},]", "_")
        for pattern, placeholder in _PLACEHOLDER_PATTERNS.items():
            path = F.regexp_replace(path, pattern, placeholder)
        return F.split(path, "(?<=/)").alias("shape")

    def _large_nodes(self, shapes: DataFrame) -> DataFrame:
        """Return the nodes whose shape count or remaining (``rest``) segment count exceeds the per-task limit."""
        sizes = shapes.groupBy(*_NODE_KEYS).agg(
            F.count("*").alias("shapes"), F.sum(F.size("rest")).alias("segments")
        )
        is_large = (F.col("shapes") > self.max_task_shapes) | (
            F.col("segments") > _MAX_TASK_SEGMENTS
        )
        return materialize(
            sizes.filter(is_large).select(*_NODE_KEYS), "url-large-nodes"
        )

    def _grow_subtree(self, node: pa.RecordBatch) -> Iterator[Columns]:
        """Build one node's subtree in memory and yield the final template and purity of each shape."""
        rows = node.select(["rest", *_COUNT_COLUMNS]).to_pylist()
        stack = [(rows, 0, node["template"][0].as_py(), node["purity"][0].as_py())]
        while stack:
            shapes, depth, template, purity = stack.pop()
            if depth == len(shapes[0]["rest"]):
                for row in shapes:
                    row.update(template=template, purity=purity)
                continue
            by_segment = self._by_segment(shapes, depth)
            for is_folder in (False, True):
                branches = [
                    Branch(
                        (segment,),
                        *[
                            sum(row[name] for row in by_segment[segment])
                            for name in _COUNT_COLUMNS
                        ],
                    )
                    for segment in sorted(by_segment)
                    if segment.endswith("/") == is_folder
                ]
                for child in merge_similar_branches(branches, self.max_g_statistic):
                    child_shapes = [
                        row for segment in child.segments for row in by_segment[segment]
                    ]
                    stack.append(
                        (
                            child_shapes,
                            depth + 1,
                            template + child.name,
                            self._purity(child, purity),
                        )
                    )
        result_columns = {
            name: [row[name] for row in rows] for name in ("template", "purity")
        }
        yield {"host": node["host"], "shape": node["shape"], **result_columns}

    def _by_segment(self, shapes: Sequence[dict], depth: int) -> dict[str, list[dict]]:
        """Group a node's shapes by their next segment, using a wildcard for segments below ``min_pages``."""
        counts, groups = Counter(), defaultdict(list)
        for row in shapes:
            counts[row["rest"][depth]] += row["pages"]
        for row in shapes:
            segment = row["rest"][depth]
            groups[
                (
                    segment
                    if counts[segment] >= self.min_pages
                    else _WILDCARD + "/" * segment.endswith("/")
                )
            ].append(row)
        return groups

    def _descend(self, shapes: DataFrame, depth: int) -> DataFrame:
        """Assign each shape to the child node that matches its next segment."""
        with_segment = shapes.withColumn("segment", F.col("shape")[depth])
        wildcard = F.when(F.col("segment").endswith("/"), f"{_WILDCARD}/").otherwise(
            _WILDCARD
        )
        is_rare = F.col("pages") < self.min_pages
        aggregates = [*_sum_counts(), F.max("purity").alias("purity")]
        segments = with_segment.groupBy(*_NODE_KEYS, "segment").agg(*aggregates)
        with_wildcards = segments.withColumn(
            "segment", F.when(is_rare, wildcard).otherwise(F.col("segment"))
        )
        branches = materialize(
            with_wildcards.groupBy(*_NODE_KEYS, "segment").agg(*aggregates),
            "url-branches",
        )
        children = broadcast_if_small(
            materialize(self._children(branches), "url-nodes")
        )

        child = F.struct("child", "child_purity")
        exact_lookup = children.select(*_NODE_KEYS, "segment", child.alias("by_name"))
        wildcard_lookup = children.select(
            *_NODE_KEYS, F.col("segment").alias("wildcard"), child.alias("by_default")
        )
        joined = with_segment.withColumn("wildcard", wildcard).join(
            exact_lookup, [*_NODE_KEYS, "segment"], "left"
        )
        matched_child = F.coalesce("by_name", "by_default")
        return joined.join(wildcard_lookup, [*_NODE_KEYS, "wildcard"], "left").select(
            "host",
            "shape",
            *_COUNT_COLUMNS,
            F.concat("template", matched_child["child"]).alias("template"),
            matched_child["child_purity"].alias("purity"),
        )

    def _children(self, branches: DataFrame) -> DataFrame:
        """Return the ``child`` and ``child_purity`` for each of the materialized ``branches``.

        Siblings with equal label counts always map to the same child, so a task receives one row per equivalence
        *class*. A node with n labels has O(n^(2/3)) classes, regardless of its number of branches.
        """
        name = F.btrim("segment", F.lit("/"))
        flagged = branches.withColumns(
            {
                "is_folder": F.col("segment").endswith("/"),
                "is_wildcard": name == _WILDCARD,
            }
        )
        labelled = flagged.filter(F.col("labelled") > 0)
        classes = labelled.groupBy(*_CLASS_KEYS).agg(
            F.sum("pages").alias("pages"),
            F.count("*").alias("siblings"),
            F.min("segment").alias("first_segment"),
            F.max("purity").alias("purity"),
        )
        ranked = labelled.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*_CLASS_KEYS).orderBy(name))
        )
        top_ranked = ranked.filter(F.col("rank") <= _MAX_NAMES_SHOWN + 1)
        names = top_ranked.groupBy(*_CLASS_KEYS).agg(
            F.collect_list("segment").alias("segments")
        )
        merged = map_groups(
            classes.join(names, _CLASS_KEYS),
            _SIBLING_KEYS,
            ["first_segment"],
            self._split,
            _CLASS_CHILD_SCHEMA,
        )
        return flagged.join(
            broadcast_if_small(materialize(merged, "url-classes")), _CLASS_KEYS, "left"
        ).select(
            *_NODE_KEYS,
            "segment",
            F.coalesce("child", "segment").alias("child"),
            F.coalesce("child_purity", "purity").alias("child_purity"),
        )

    def _split(self, classes: pa.RecordBatch) -> Iterator[Columns]:
        """Assign a child node to each equivalence class of one node's folders or pages."""
        rows, branches, child_by_segment = classes.to_pylist(), [], {}
        for row in rows:
            label_counts = [row[name] * row["siblings"] for name in ("labelled", "bad")]
            branches.append(
                Branch(
                    tuple(row["segments"]), row["pages"], *label_counts, row["siblings"]
                )
            )
        for child in merge_similar_branches(branches, self.max_g_statistic):
            child_by_segment |= dict.fromkeys(
                child.segments, (child.name, self._purity(child, rows[0]["purity"]))
            )
        names, purities = zip(
            *[child_by_segment[branch.segments[0]] for branch in branches], strict=True
        )
        yield {
            **{name: classes[name] for name in _CLASS_KEYS},
            "child": names,
            "child_purity": purities,
        }

    def _purity(self, child: Branch, parent_purity: float) -> float:
        if not child.labelled:
            return parent_purity
        return (child.bad + self.smoothing * parent_purity) / (
            child.labelled + self.smoothing
        )


def merge_similar_branches(
    branches: Sequence[Branch], max_g_statistic: float
) -> list[Branch]:
    """Greedily merge branches by ascending bad-label rate, starting a new group when a G-test finds a difference.

    Ties keep their input order, except that branches with equal counts are grouped at their first occurrence. A
    branch that aggregates such siblings is tested on one sibling's counts, since all would join the same group.
    Unlabelled branches give no evidence of similarity and are returned unmerged.
    """
    classes: dict[tuple[int, int], list[Branch]] = {}
    for branch in branches:
        classes.setdefault(
            (branch.labelled // branch.siblings, branch.bad // branch.siblings), []
        ).append(branch)
    unlabelled = classes.pop((0, 0), [])

    groups: list[list[Branch]] = []
    labelled_count = bad_count = 0
    for label_counts in sorted(classes, key=lambda counts: counts[1] / counts[0]):
        if (
            not groups
            or _g_statistic((labelled_count, bad_count), label_counts) > max_g_statistic
        ):
            groups.append([])
            labelled_count = bad_count = 0
        groups[-1] += classes[label_counts]
        labelled_count += sum(branch.labelled for branch in classes[label_counts])
        bad_count += sum(branch.bad for branch in classes[label_counts])
    return [*map(_merge_branches, groups), *unlabelled]


def looks_like_spam(html: Column | str) -> Column:
    """Heuristically flag content with any of the ``SPAM_WORDS`` or many symbol runs. Null input returns null."""
    has_spam_word = F.rlike(
        html, F.lit(rf"(?i)\b(?:{'|'.join(map(re.escape, SPAM_WORDS))})\b")
    )
    return has_spam_word | (
        F.regexp_count(html, F.lit(r"[#*$%&!]{2,}")) >= _SYMBOL_RUN_THRESHOLD
    )


def _merge_branches(branches: Sequence[Branch]) -> Branch:
    segments, *counts = zip(*branches, strict=True)
    return Branch(tuple(chain.from_iterable(segments)), *map(sum, counts))


def _g_statistic(first: tuple[int, int], second: tuple[int, int]) -> float:
    """Compute the G-test statistic for two pairs of (labelled, bad) page counts."""
    pooled = (first[0] + second[0], first[1] + second[1])
    return 2 * (
        _log_likelihood(*first) + _log_likelihood(*second) - _log_likelihood(*pooled)
    )


def _log_likelihood(labelled_count: int, bad_count: int) -> float:
    return sum(
        count * math.log(count / labelled_count)
        for count in (bad_count, labelled_count - bad_count)
        if count
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        F.when(
            rule.fits(),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
