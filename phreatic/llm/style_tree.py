"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree. Subtrees whose layout and text barely vary across pages are treated as
template, and the rest as content. The tree is stored as DataFrame rows, so a host of any size can be distributed.
"""

from collections import ChainMap, Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract,
    sha2,
    size,
    struct,
    substring,
    try_divide,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from phreatic.frames import materialize_parquet
from phreatic.llm.arrays import iter_text_slices
from phreatic.llm.dom import parse
from phreatic.llm.keys import salted_join
from phreatic.llm.memory import limit_batches
from phreatic.llm.page_branches import (
    extract_node_features,
    select_main_text,
    compute_node_keys,
    compute_template_key,
)

_OBSERVATION_SCHEMA = pa.schema(
    dict.fromkeys(["node", "feature", "chars", "pages"], pa.int64())
    | {"host": pa.string(), "jumps": pa.list_(pa.int64())}
    | {"digest": pa.binary(), "shape": pa.int64(), "nodes": pa.list_(pa.int64())}
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
# Nodes on at least this fraction of a host's pages are joined by host, the rest by page. Does not affect results.
_COMMON_FRACTION = 0.001


@dataclass(frozen=True)
class StyleTreeSettings:
    """Settings for boilerplate removal.

    A subtree is removed if its importance is below ``threshold`` times that of the page's main text. A node is
    scored if it occurs on at least two pages, regardless of how many pages its host has.
    Each distinct layout of a node multiplies the weight of its content score by ``attenuation``, shifting the
    remainder to its presentation score.

    Entropy cannot detect reader comments, rotating ads, or any boilerplate on a single-page host. With
    ``markup_hints``, tags, class names and link density are also used as boilerplate signals.
    """

    threshold: float = 0.5
    attenuation: float = 0.9
    markup_hints: bool = True


def extract_main_text(
    pages: DataFrame, settings: StyleTreeSettings = StyleTreeSettings()
) -> DataFrame:
    """Extract the main text of each ``page_id, url, html`` row, returning ``page_id, url, text``.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document order with a space.
    Null html yields empty text. A page whose url is null or has no host belongs to no site and is scored on its
    markup alone. Duplicate rows and rows with a null id are kept. Pages are never truncated by length, depth or width.
    Empty input returns no rows, and extra columns are ignored.
    """
    limit_batches(pages.sparkSession)
    observations = _build_observations(pages)
    pages = _with_host_and_digest(pages)
    host_counts = pages.groupBy("host").agg(F.count("*").alias("members"))
    templates = _importance_from_observations(observations, settings).where(
        col("importance") < settings.threshold
    )
    templates = materialize_parquet(salted_join(templates, host_counts, "host", "node"))
    is_common = col("pages") >= _COMMON_FRACTION * col("members")
    salt_key = struct("page_id", "url")
    host_maps = host_counts.join(
        templates.where(is_common)
        .groupBy("host")
        .agg(_collect_importance_map().alias("common")),
        "host",
        "left",
    )
    enriched = salted_join(
        pages,
        _group_importance_by_page(observations, templates.where(~is_common)),
        "digest",
        salt_key,
        "left",
    )
    enriched = salted_join(
        enriched.drop("members", "digest"), host_maps, "host", salt_key, "left"
    ).drop("members")

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host_importance: dict[str, dict[int, float]] = {}
            for chunk in (
                batch[text_slice]
                for text_slice in iter_text_slices(batch["html"], 4 << 20)
            ):
                texts = []
                columns = (chunk[name].to_pylist() for name in ("host", "html", "own"))
                for i, (host, html, page_importance) in enumerate(zip(*columns)):
                    if host not in host_importance:
                        host_importance[host] = dict(chunk["common"][i].as_py() or [])
                    importance = (
                        ChainMap(host_importance[host], dict(page_importance))
                        if page_importance
                        else host_importance[host]
                    )
                    page = parse(html)
                    keys = compute_node_keys(page, host)
                    texts.append(
                        select_main_text(
                            page,
                            keys,
                            importance,
                            settings.threshold,
                            settings.markup_hints,
                        )
                    )
                yield chunk.select(["page_id", "url"]).append_column(
                    "text", pa.array(texts, pa.string())
                )

    return enriched.mapInArrow(
        extract_batches,
        pages.select("page_id", "url", col("html").alias("text")).schema,
    )


def compute_node_importance(
    pages: DataFrame, settings: StyleTreeSettings = StyleTreeSettings()
) -> DataFrame:
    """Return ``host, node, importance`` for every style tree node that can be scored.

    For a node on ``m`` pages, entropies use base ``m``. Its presentation score is the entropy of its layouts. A text's
    content score is one minus the entropy of its distribution over those pages, and a node's is the length-weighted
    mean. A subtree's importance blends its presentation score with the content score of all its text. It is at least
    that of its most important text, because a subtree may only be removed if it is entirely template.
    """
    return _importance_from_observations(_build_observations(pages), settings).drop(
        "pages"
    )


def _importance_from_observations(
    observations: DataFrame, settings: StyleTreeSettings
) -> DataFrame:
    """Compute the result of ``compute_node_importance`` from observations, plus each node's ``pages`` count."""
    feature_counts = (
        observations.where("node IS NOT NULL")
        .groupBy("node", "feature", "chars")
        .agg(F.sum("pages").alias("pages"))
    )
    is_layout = col("chars") == 0
    count = col("pages")
    chars = col("chars") * col("pages")
    m = F.sum(when(is_layout, count))
    nodes = feature_counts.groupBy("node").agg(
        m.alias("pages"),
        count_if(is_layout).alias("layouts"),
        (1 - try_divide(F.sum(when(is_layout, count * log(count))), m * log(m))).alias(
            "presentation"
        ),
        F.sum(chars).alias("chars"),
        (
            F.sum(chars)
            - coalesce(try_divide(F.sum(chars * log(count)), log(m)), lit(0))
        ).alias("novel"),
    )
    nodes = materialize_parquet(
        nodes.join(
            observations.where("host IS NOT NULL")
            .select("node", "host", "jumps")
            .distinct(),
            "node",
        )
    )

    scorable_nodes = nodes.where("pages > 1").join(
        _aggregate_subtree_content(nodes), "node"
    )
    weight = F.pow(lit(settings.attenuation), "layouts")
    importance = F.round(
        greatest((1 - weight) * col("presentation") + weight * col("content"), "best"),
        6,
    )
    return scorable_nodes.select(
        "host", "node", importance.alias("importance"), "pages"
    )


def _aggregate_subtree_content(nodes: DataFrame) -> DataFrame:
    """Return the overall (``content``) and maximum (``best``) content score of each subtree that contains text.

    Uses pointer jumping: ``jumps`` lists a node's ancestors at distances 1, 2, 4 and so on. Each iteration propagates
    the node's totals to the next of these ancestors, doubling the depth that the totals cover.
    """
    totals = nodes.select(
        "node", "jumps", "chars", "novel", try_divide("novel", "chars").alias("best")
    )
    for level in range(nodes.agg(F.max(size("jumps"))).first()[0] or 0):
        receivers = array_compact(array("node", get("jumps", level)))
        by_receiver = totals.withColumn("receiver", explode(receivers)).groupBy(
            col("receiver").alias("node")
        )
        receiver_jumps = F.max(when(col("receiver") == col("node"), col("jumps")))
        totals = by_receiver.agg(
            receiver_jumps, F.sum("chars"), F.sum("novel"), F.max("best")
        ).toDF(*totals.columns)
    return totals.where("chars > 0").select(
        "node", (col("novel") / col("chars")).alias("content"), "best"
    )


def _group_importance_by_page(
    observations: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return the ``digest``, importance map (``own``) and copy count (``members``) of each page with template nodes."""
    shapes = (
        observations.where("nodes IS NOT NULL")
        .select("shape", "nodes")
        .dropDuplicates(["shape"])
    )
    template_nodes = templates.select(
        "node", "importance", col("pages").alias("members")
    )
    matched_nodes = salted_join(
        shapes.select("shape", explode("nodes").alias("node")),
        template_nodes,
        "node",
        "shape",
    )
    shape_maps = matched_nodes.groupBy("shape").agg(
        _collect_importance_map().alias("own"), F.min("members").alias("members")
    )
    digest_counts = (
        observations.where("shape IS NOT NULL").groupBy("digest", "shape").count()
    )
    return salted_join(digest_counts, shape_maps, "shape", "digest").select(
        "digest", "own", col("count").alias("members")
    )


def _collect_importance_map() -> Column:
    return map_from_entries(collect_list(struct("node", "importance")))


def _with_host_and_digest(pages: DataFrame) -> DataFrame:
    """Add ``host`` and a ``digest`` of host and html. The digest is the page key, as ids can be null or duplicated."""
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    digest = unhex(substring(sha2(concat_ws("/", host, "html"), 256), 1, 32))
    return pages.select(
        "page_id", "url", "html", host.alias("host"), digest.alias("digest")
    )


def _build_observations(pages: DataFrame) -> DataFrame:
    pages_with_host = (
        _with_host_and_digest(pages)
        .where("host != ''")
        .select("host", "html", "digest")
    )
    return materialize_parquet(
        pages_with_host.mapInArrow(
            _extract_observation_batches, from_arrow_schema(_OBSERVATION_SCHEMA)
        )
    )


def _extract_observation_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial page counts per node and feature. A node's first row in a chunk also has its ``host`` and ``jumps``.

    Rows with a null node hold each page's ``shape``, and the first row for a shape also lists its ``nodes``.
    """
    for chunk in (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["html"], 4 << 20)
    ):
        counts, node_metadata, seen_shapes, shape_rows = Counter(), {}, set(), []
        for host, html, digest in zip(*chunk.to_pydict().values()):
            page = parse(html)
            keys = compute_node_keys(page, host)
            shape = compute_template_key(keys)
            shape_rows.append(
                {
                    "digest": digest,
                    "shape": shape,
                    "nodes": None if shape in seen_shapes else sorted(set(keys)),
                }
            )
            seen_shapes.add(shape)
            counts.update(extract_node_features(page, keys))
            node_metadata[keys[0]] = (host, [])
            for element, key in zip(page.elements, keys):
                if key not in node_metadata:
                    jumps = [keys[element.parent]]
                    while len(ancestor_jumps := node_metadata[jumps[-1]][1]) >= len(
                        jumps
                    ):
                        jumps.append(ancestor_jumps[len(jumps) - 1])
                    node_metadata[key] = (host, jumps)
        feature_rows = [
            (*feature, count, *node_metadata.pop(feature[0], (None, None)))
            for feature, count in counts.items()
        ]
        yield pa.record_batch(
            [*map(list, zip(*feature_rows)), *[[None] * len(feature_rows)] * 3],
            schema=_OBSERVATION_SCHEMA,
        )
        yield pa.RecordBatch.from_pylist(shape_rows, _OBSERVATION_SCHEMA)
