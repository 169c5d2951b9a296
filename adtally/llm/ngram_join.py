"""Near copies of documents: an exact Jaccard join on word n-grams.

Documents link when ``100 * |A and B| >= percent * |A or B|`` for their sets of n-grams.
Three steps keep the work near the size of the input:

1. *Rarity.*  Packed n-gram hashes are shuffled once to count in how many different sets
   each occurs.  An n-gram of one set can match nothing, so only the shared ones travel on.
2. *Prefixes.*  With n-grams ordered by rarity, linked sets share one of their first
   ``|A| - ceil(|A| * percent / 100) + 1``.  Most documents have no shared n-gram that early
   and drop out.  The others form families that are connected by common prefix n-grams.
3. *Verification.*  A family is checked in blocks of bounded size.  There each document's
   prefix grows by as many n-grams as its estimated candidate cost asks for, and a pair must
   then share correspondingly many before its sets are compared.  Pairs that are already
   connected are skipped, and only links of a spanning forest leave the task.

Equal sets are one node throughout, so exact copies cost no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from adtally.llm.components import components, saved
from adtally.llm.words import NOT_SPACE, Words, mix, pieces, shingles, split_words

#: Bits of an n-gram's hash; the other 12 hold a document's place in its slice or the rarity.
TOKEN_BITS = np.uint64(52)
SPARE = np.uint64(12)
TOKEN = np.uint64((1 << 52) - 1)
LOW = np.uint64((1 << 12) - 1)
#: Documents of a family that one task compares; larger families are compared block by block.
BLOCK = 2000
#: The most shared prefix n-grams that a pair can be asked for.
MOST_SHARED = 16

DOCS = "ids array<long>, nodes array<long>, sizes array<int>"


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``.

    Words are runs of non-space characters, A-Z lower-cased.  A document of fewer than ``n``
    words has its whole word sequence as its only n-gram.  One without words (or with null
    text) has an empty set and is alone.  ``component_id`` is the smallest ``doc_id`` that
    links reach.  Repeated rows each keep their row; other columns are ignored.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    grams = texts.mapInArrow(lambda batches: _grams(batches, n, parts),
                             f"bucket int, entries binary, who binary, counts binary, {DOCS}")
    shared = grams.groupBy("bucket").applyInArrow(
        lambda table: _shared(table, parts), f"bucket int, entries binary, who binary, counts binary, {DOCS}")
    found = saved(shared.groupBy("bucket").applyInArrow(
        lambda table: _candidates(table, percent),
        f"node long, size int, prefix int, grams array<long>, {DOCS}"))

    rows = found.where("ids is not null").select(F.explode(F.arrays_zip("ids", "nodes", "sizes")).alias("d")) \
        .select(F.col("d.ids").alias("doc_id"), F.col("d.nodes").alias("node"), F.col("d.sizes").alias("size"))
    sets = found.where("node is not null").select("node", "size", "prefix", "grams")
    links = components(_links(sets, percent))

    # The smallest document of each set, then of each component, then back to the documents.
    nodes = rows.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("least")) \
        .join(links.withColumnRenamed("a", "node"), "node", "left") \
        .select("node", "least", F.coalesce("b", "node").alias("root"))
    roots = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = nodes.join(roots, "root").select("node", "component_id")
    return rows.withColumn("node", F.when(F.col("size") > 0, F.col("node"))).join(labels, "node", "left") \
        .select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` of a spanning forest of the candidate sets."""
    lists = sets.select("node", F.explode(F.slice("grams", F.lit(1), F.col("prefix"))).alias("gram"))
    heads = lists.groupBy("gram").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    families = components(lists.join(heads, "gram").where("node <> head")
                          .select(F.col("node").alias("a"), F.col("head").alias("b")).distinct())
    members = families.select(F.col("a").alias("node"), F.col("b").alias("family")) \
        .union(families.select(F.col("b").alias("node"), F.col("b").alias("family")).distinct())
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))) \
        .otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    dealt = members.join(blocks, "family").withColumn("block", mine).select(
        "node", "family", "block", F.explode(others).alias("other"))
    return dealt.join(sets, "node").select(
        "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "node", "size", "prefix", "grams") \
        .groupBy("family", "i", "j").applyInArrow(lambda table: _compare(table, percent), "a long, b long")


def _sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams as sorted ``row << 52 | hash``, and their number in each row."""
    hashes, length = words.hashes(), np.diff(words.first)
    row = words.rows()
    whole = np.flatnonzero(np.arange(len(row)) + n <= words.first[row + 1])
    keys = [(row[whole].astype(np.uint64) << TOKEN_BITS) | (shingles(hashes, n)[whole] >> SPARE)]
    for k in range(1, n):
        few = np.flatnonzero(length == k)
        keys.append((few.astype(np.uint64) << TOKEN_BITS) | (shingles(hashes, k)[words.first[few]] >> SPARE))
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    return keys, np.bincount((keys >> TOKEN_BITS).astype(np.int64), minlength=len(length))


def _cuts(parts: int, shift: np.uint64) -> np.ndarray:
    """Where each of ``parts`` equal ranges of hashes begins."""
    return np.array([(k << 52) // parts for k in range(1, parts)], np.uint64) << shift


_LISTS = {"ids": pa.list_(pa.int64()), "nodes": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32())}
_PACKED = {"bucket": pa.int32(), "entries": pa.binary(), "who": pa.binary(), "counts": pa.binary()} | _LISTS
_FOUND = {"node": pa.int64(), "size": pa.int32(), "prefix": pa.int32(), "grams": pa.list_(pa.int64())} | _LISTS


def _packed(rows: list[dict], schema: dict | None = None) -> pa.RecordBatch:
    """A batch of ``rows``; a column that a row lacks is null."""
    schema = schema or _PACKED
    return pa.RecordBatch.from_arrays([pa.array([r.get(k) for r in rows], t) for k, t in schema.items()], list(schema))


def _grams(batches: Iterator[pa.RecordBatch], n: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Each slice's n-grams, packed by range of hashes, and its documents' set ids."""
    cuts = _cuts(parts, SPARE)
    for batch in batches:
        for piece in pieces(batch, "text"):
            keys, sizes = _sets(split_words(piece.column("text"), NOT_SPACE), n)
            ends = np.cumsum(sizes)
            sums = np.r_[np.uint64(0), np.cumsum(mix(keys & TOKEN))]
            node = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
            docs = {"ids": piece.column("doc_id").to_pylist(), "nodes": node.view(np.int64), "sizes": sizes}
            # Of equal sets only the first one sends its n-grams.
            first = np.zeros(len(node), bool)
            first[np.unique(node, return_index=True)[1]] = True
            row = keys >> TOKEN_BITS
            entries = np.sort((((keys & TOKEN) << SPARE) | row)[first[row.astype(np.int64)]])
            rows = [{"bucket": int(node[0] % np.uint64(parts)), **docs}]
            for bucket, part in enumerate(np.split(entries, np.searchsorted(entries, cuts))):
                if len(part):
                    local = (part & LOW).astype(np.int64)
                    there = np.flatnonzero(np.bincount(local))
                    place = np.zeros(4096, np.uint64)
                    place[there] = np.arange(len(there))
                    rows.append({"bucket": bucket, "entries": ((part & ~LOW) | place[local]).tobytes(),
                                 "who": node[there].tobytes(), "counts": sizes[there].astype(np.uint32).tobytes()})
            yield _packed(rows)


def _documents(table: pa.Table) -> list[dict]:
    """The rows that only carry documents along."""
    return table.filter(pc.is_valid(table["ids"])).select(["bucket", *_LISTS]).to_pylist()


def _unpack(table: pa.Table, column: str, kind) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in table[column] if x.is_valid]


def _shared(table: pa.Table, parts: int) -> pa.Table:
    """Of one range of hashes, the n-grams that occur in several sets, by range of sets."""
    rows = _documents(table)
    tokens, nodes, sizes = [], [], []
    for part, who, count in zip(_unpack(table, "entries", np.uint64), _unpack(table, "who", np.uint64),
                                _unpack(table, "counts", np.uint32), strict=True):
        local = (part & LOW).astype(np.int64)
        tokens.append(part >> SPARE)
        nodes.append(who[local])
        sizes.append(count[local])
    if tokens:
        token, node, size = map(np.concatenate, (tokens, nodes, sizes))
        del tokens, nodes, sizes
        order = np.argsort(token, kind="stable")
        token = token[order]
        several = np.zeros(len(token), bool)
        several[1:] = token[1:] == token[:-1]
        several[:-1] |= several[1:]
        order, token = order[several], token[several]
        node, size = node[order], size[order]
        order = np.lexsort((node, token))
        token, node, size = token[order], node[order], size[order]
        new = np.r_[True, (token[1:] != token[:-1]) | (node[1:] != node[:-1])][:len(token)]
        token, node, size = token[new], node[new], size[new]
        start = np.flatnonzero(np.r_[True, token[1:] != token[:-1]][:len(token)])
        often = np.diff(np.r_[start, len(token)])
        often = np.repeat(often, often)
        keep = often > 1
        entry = (np.minimum(often[keep], 4095).astype(np.uint64) << TOKEN_BITS) | token[keep]
        node, size = node[keep], size[keep]
        order = np.argsort(node)
        entry, node, size = entry[order], node[order], size[order]
        cuts = np.r_[0, np.searchsorted(node, _cuts(parts, SPARE)), len(node)]
        rows += [{"bucket": k, "entries": entry[a:b].tobytes(), "who": node[a:b].tobytes(), "counts": size[a:b].tobytes()}
                 for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    return pa.Table.from_batches([_packed(rows)])


def _candidates(table: pa.Table, percent: int) -> pa.Table:
    """Sets with a shared n-gram in their prefix: their shared n-grams, rarest first."""
    schema = pa.schema(_FOUND)
    out = [_packed(_documents(table), _FOUND)]
    entries = _unpack(table, "entries", np.uint64)
    if entries:
        entry, node = np.concatenate(entries), np.concatenate(_unpack(table, "who", np.uint64))
        size = np.concatenate(_unpack(table, "counts", np.uint32)).astype(np.int64)
        order = np.lexsort((entry, node))
        entry, node, size = entry[order], node[order], size[order]
        start = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        shared, size = np.diff(np.r_[start, len(node)]), size[start]
        prefix = shared - -(-size * percent // 100) + 1   # the unshared n-grams come first
        keep = prefix > 0
        grams = pa.ListArray.from_arrays(np.r_[0, np.cumsum(shared[keep])].astype(np.int32),
                                         entry[np.repeat(keep, shared)].view(np.int64))
        count = int(keep.sum())
        out.append(pa.RecordBatch.from_arrays(
            [pa.array(node[start][keep].view(np.int64)), pa.array(size[keep].astype(np.int32)),
             pa.array(prefix[keep].astype(np.int32)), grams, *(pa.nulls(count, t) for t in _LISTS.values())],
            list(_FOUND)))
    return pa.Table.from_batches(out, schema)


def _demands(prefix: np.ndarray, shared: np.ndarray, start: np.ndarray, often: np.ndarray) -> np.ndarray:
    """How many prefix n-grams a pair of each document must share.

    A prefix that is longer by ``k`` guarantees ``k + 1`` common n-grams.  It costs more
    entries to read but leaves at most ``entries / (k + 1)`` pairs to compare.
    """
    total = np.r_[0, np.cumsum(often)]
    most = np.minimum(shared - prefix + 1, MOST_SHARED)
    best, demand = np.full(len(prefix), np.inf), np.ones(len(prefix), np.int64)
    for k in range(1, MOST_SHARED + 1):
        read = total[start + np.minimum(prefix + k - 1, shared)] - total[start]
        cost = np.where(k <= most, read + read / k * shared, np.inf)
        demand[cost < best] = k
        best = np.minimum(best, cost)
    return demand


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Links of a spanning forest among the sets of one block."""
    node, size = table["node"].to_numpy(), table["size"].to_numpy().astype(np.int64)
    lists = table["grams"].combine_chunks()
    shared = pc.list_value_length(lists).to_numpy().astype(np.int64)
    gram = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    start = np.cumsum(shared) - shared
    often = np.bincount(gram)[gram]
    prefix = table["prefix"].to_numpy().astype(np.int64)
    demand = _demands(prefix, shared, start, often)
    prefix = np.minimum(prefix + demand - 1, shared)

    owner = np.repeat(np.arange(len(node)), prefix)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(prefix) - prefix, prefix) + start[owner]
    order = np.argsort(gram[at], kind="stable")
    posted, heads = owner[order], np.searchsorted(gram[at][order], np.arange(gram.max() + 2))

    # Sets that consist of the most common n-grams come first: most others link to them.
    rank = np.empty(len(node), np.int64)
    first = np.argsort(-np.add.reduceat(often, start) / size, kind="stable")
    rank[first] = np.arange(len(node))
    label, mark = np.arange(len(node)), np.zeros(gram.max() + 1, bool)
    for x in first:
        own = gram[start[x]:start[x] + shared[x]]
        near = np.concatenate([posted[heads[g]:heads[g + 1]] for g in own[:prefix[x]]])
        count = np.bincount(near, minlength=len(node))
        near = np.flatnonzero((count >= np.minimum(demand, demand[x])) & (label != label[x]) & (rank > rank[x]))
        need = percent * (size[near] + size[x])          # of (100 + percent) * common
        near = near[(100 + percent) * np.minimum(shared[near], shared[x]) >= need]
        if not len(near):
            continue
        mark[own] = True
        long = shared[near]
        ends = np.cumsum(long)
        all_grams = gram[np.arange(ends[-1]) + np.repeat(start[near] - ends + long, long)]
        common = np.add.reduceat(mark[all_grams].astype(np.int64), ends - long)
        mark[own] = False
        linked = near[(100 + percent) * common >= percent * (size[near] + size[x])]
        if len(linked):
            label[np.isin(label, label[linked])] = label[x]
    least = np.full(len(node), np.iinfo(np.int64).max)
    np.minimum.at(least, label, node)
    return pa.table({"a": node, "b": least[label]}).filter(pa.array(node != least[label]))
