"""Exact deduplication: select one canonical document per distinct text, using Patricia tries over the full texts.

Duplicates are first merged within each batch to limit skew: even a text that makes up a third of the corpus is
shuffled only once per batch. Each batch's duplicate ids stay in an intermediate table and are joined back to the result.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.llm.corpus import WHITESPACE_PATTERN, filter_kept_documents, row_key
from landfall.llm.trie import PatriciaTrie, Terminal
from landfall.runtime.scratch import Materializer, materialize, workspace

# Keys are compared in field order. ``part`` distinguishes identical rows that were read in different batches.
_DOC_KEY_TYPE = pa.struct(
    {
        "no_id": pa.bool_(),
        "id_key": pa.int64(),
        "text_key": pa.int64(),
        "part": pa.int64(),
    }
)
_TERMINAL_SCHEMA = pa.schema(
    {
        "content": pa.binary(),
        "length": pa.int64(),
        "text_sha256": pa.string(),
        "owner": _DOC_KEY_TYPE,
        "copies": pa.int64(),
        "members": pa.list_(_DOC_KEY_TYPE),
    }
)
_BYTES_PER_BATCH = 2**22


def _batch_to_terminals(batch: pa.RecordBatch) -> Iterator[tuple[bytes, Terminal]]:
    """Convert ``content, owner, copies`` rows to trie terminals, each with its ``owner`` as the only member."""
    doc_keys = zip(*(field.to_pylist() for field in batch["owner"].flatten()))
    for content, doc_key, count in zip(
        batch["content"], doc_keys, batch["copies"].to_pylist()
    ):
        yield content.as_py(), Terminal(doc_key, count, [doc_key])


def _terminals_to_batches(
    terminals: Iterable[tuple[bytes, Terminal]], settled: bool
) -> Iterator[pa.RecordBatch]:
    """Serialize terminals, with the text's digest if ``settled`` and otherwise the full text for the next pass."""
    rows, batch_bytes = [], 0
    for content, terminal in terminals:
        text_fields = (
            {"text_sha256": hashlib.sha256(content).hexdigest()}
            if settled
            else {"content": content}
        )
        rows.append({**text_fields, "length": len(content), **vars(terminal)})
        batch_bytes += len(content)
        if batch_bytes > _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, _TERMINAL_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _TERMINAL_SCHEMA)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trie = PatriciaTrie()
        for content, terminal in _batch_to_terminals(batch):
            trie.insert(content, terminal)
        yield from _terminals_to_batches(trie, settled=False)


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition in one trie. Subtrees that do not fit, and later texts under them, spill to the next pass."""
    trie = PatriciaTrie()

    def insert_and_spill() -> Iterator[tuple[bytes, Terminal]]:
        for batch in batches:
            for (content, terminal), members in zip(
                _batch_to_terminals(batch), batch["members"].to_pylist()
            ):
                terminal.members = members
                if not trie.insert(content, terminal):
                    yield content, terminal
                elif trie.size > trie_bytes:
                    yield from trie.spill()

    yield from _terminals_to_batches(insert_and_spill(), settled=False)
    yield from _terminals_to_batches(trie, settled=True)


def _resolve_canonical_docs(
    pending: DataFrame, trie_bytes: int, partition_bytes: int, keep: Materializer
) -> DataFrame:
    """Partition texts by length and hash and deduplicate them, repeating on spilled subtrees until none remain."""
    passes = []
    deduplicate = partial(_deduplicate_partition, trie_bytes=trie_bytes)
    min_partitions = int(pending.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while (
        pending_bytes := pending.agg(F.sum("length")).first()[0]
    ) is not None or not passes:
        content_hash = xxhash64(lit(len(passes)), "content")
        partitioned = pending.repartition(
            max(min_partitions, (pending_bytes or 0) // partition_bytes),
            "length",
            content_hash,
        )
        passes.append(
            keep(
                partitioned.mapInArrow(deduplicate, from_arrow_schema(_TERMINAL_SCHEMA))
            )
        )
        pending = passes[-1].where("text_sha256 IS NULL")
    return reduce(DataFrame.unionByName, passes).where("text_sha256 IS NOT NULL")


def find_exact_duplicates(
    docs: DataFrame, trie_bytes: int = 2**27, partition_bytes: int = 2**25
) -> DataFrame:
    """Group texts that match after collapsing whitespace runs to one space, and keep the smallest id in each group.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256`` and the ``row_key``. Each task
    receives up to roughly ``partition_bytes`` and spills above ``trie_bytes``; neither setting affects the result.

    Null text is treated as empty, and a text longer than ``trie_bytes`` gets its own trie. Null ids sort last.
    Exactly one row per group is kept, even if ids or entire rows are duplicated. Other columns are ignored, and
    empty input produces empty output.
    """
    # The pattern skips single spaces, which are by far the most common whitespace runs.
    content = regexp_replace(
        coalesce("text", lit("")),
        rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))",
        " ",
    )
    doc_key = struct(
        isnull("doc_id").alias("no_id"), *row_key(), lit(0).cast("bigint").alias("part")
    )
    normalized = docs.select(
        content.cast("binary").alias("content"),
        doc_key.alias("owner"),
        lit(1).alias("copies"),
    )

    with workspace(docs.sparkSession) as keep:
        batch_groups = normalized.mapInArrow(
            _deduplicate_within_batches, from_arrow_schema(_TERMINAL_SCHEMA)
        )
        batch_groups = keep(
            batch_groups.withColumn(
                "owner", col("owner").withField("part", monotonically_increasing_id())
            )
        )
        canonical_docs = _resolve_canonical_docs(
            batch_groups.withColumn("members", array("owner")),
            trie_bytes,
            partition_bytes,
            keep,
        )
        canonical_lookup = canonical_docs.select(
            explode("members.part").alias("part"), "owner", "copies", "text_sha256"
        )
        members = batch_groups.select(
            "owner.part", posexplode(sort_array("members")).alias("rank", "member")
        )
        return materialize(
            members.join(canonical_lookup, "part").selectExpr(
                "IF(member.no_id, NULL, member.id_key) AS doc_id",
                "IF(owner.no_id, NULL, owner.id_key) AS keep_id",
                "copies AS group_size",
                "part = owner.part AND rank = 0 AS kept",
                "text_sha256",
                "member.id_key",
                "member.text_key",
            )
        )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Drop exact duplicates, returning the rows that ``find_exact_duplicates`` keeps with all columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))
