"""Near duplicates from HyperMinHash sketches, confirmed on whole shingle sets.

A document's distinct word shingles are dealt to buckets by their hash.  Each bucket keeps its
smallest hash as a register of 16 bits: the number of leading zeros and the first bits behind
them.  Bands of registers give candidate pairs, an estimate of the Jaccard similarity that
allows for accidental register matches sorts out most false ones, and the rest are compared on
their full sets.

Groups of copies may be very large, so pairs within them are not listed.  Documents with equal
sets are one node.  Each node is first compared with the document that it shares most bands
with among the first ones of each band; that joins most of a group.  Only pairs from different
components are then compared.  Bands that fill up because many documents share a passage give
way to the rare shingles of their documents, which miss no link.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.common import small_batches, written
from staylens.llm.components import connected_components

BUCKETS, BAND_ROWS, BANDS, MANTISSA_BITS = 256, 6, 42, 10
U = np.uint64
BASE = U(0x9E3779B97F4A7C15)
# Chance that two different minima get the same register: equal leading zeros (1/3) and mantissa.
COLLISION = 1 / (3 << MANTISSA_BITS)
# A passage that many documents share can fill a whole band.  Documents that would meet more than
# CROWD others of other components there are matched by their rare shingles instead.
CROWD = 8
SPREAD = 6  # standard deviations that an estimate may fall below the threshold


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, 2**bits of each."""
    inverse = U(pow(int(BASE), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.concatenate([[U(1)], np.full((1 << bits) - 1, x, U)])) for x in (BASE, inverse))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles; a shorter text has one shingle.

    ASCII letters are lower-cased and words are split at ASCII white space only.
    """
    parts = text.encode("utf-8", "replace").lower().split() if text else []
    if not parts:
        return np.zeros(0, U)
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    power, inverse = _powers(max(14, len(data).bit_length()))
    sums = np.concatenate([[U(0)], np.cumsum((data.astype(U) + U(1)) * power[:len(data)], dtype=U)])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[words - 1:] if len(ends) >= words else ends[-1:]
    starts = starts[:len(last)]
    hashes = (sums[last] - sums[starts]) * inverse[starts]
    hashes ^= hashes >> U(32)
    hashes *= U(0xD6E8FEB86659FD93)
    hashes ^= hashes >> U(29)
    hashes *= U(0xD6E8FEB86659FD93)
    return np.unique(hashes ^ (hashes >> U(32)))


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each bucket, the order in which the others lend it their register when it is empty."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(BUCKETS, dtype=np.uint8), (BUCKETS, 1)), axis=1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The 16-bit registers of a sorted, non-empty set of hashes."""
    buckets = (hashes >> U(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    fraction, exponent = np.frexp((hashes[first] << U(8)).astype(np.float64))
    mantissa = np.maximum(0, (fraction * (2 << MANTISSA_BITS)).astype(np.int64) - (1 << MANTISSA_BITS))
    own = ((64 - exponent) << MANTISSA_BITS) + mantissa
    filled, out = buckets[first], np.full(BUCKETS, -1)
    out[filled] = own
    empty = np.flatnonzero(out < 0)
    if len(empty):
        out[empty] = own[_lenders()[empty[:, None], filled].argmin(axis=1)]
    return out.astype("<u2")


def _sketch(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    def sketch(batches):
        for batch in small_batches(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                hashes = shingle_set(text, words)
                rows.append((len(hashes), hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(),
                             registers(hashes).tobytes() if len(hashes) else b""))
            sizes, digests, sketches = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.binary())], ["id", "n", "digest", "registers"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(sketch, f"id {kind}, n long, digest binary, registers binary")


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are as similar as asked, estimates first."""
    def side(name):
        return nodes.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("registers").alias(f"r_{name}"))

    def estimate(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(x).to_pylist()), "<u2").reshape(-1, BUCKETS) for x in ("r_a", "r_b"))
            equal = (a == b).mean(axis=1)
            likely = (equal - COLLISION) / (1 - COLLISION)
            size = np.minimum(np.minimum(batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()), BUCKETS)
            least = percent / 100 - SPREAD * np.sqrt(percent / 100 * (1 - percent / 100) / np.maximum(size, 1))
            yield batch.select(["a", "b"]).filter(pa.array(likely >= least))

    def compare(batches):
        for batch in small_batches(batches):
            keep = []
            for one, two in zip(batch.column("t_a").to_pylist(), batch.column("t_b").to_pylist()):
                one, two = shingle_set(one, words), shingle_set(two, words)
                common = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(two) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = nodes.schema["id"].dataType.simpleString()
    near = (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            .mapInArrow(estimate, f"a {kind}, b {kind}"))
    return written(
        near.join(texts.select(F.col("id").alias("a"), F.col("text").alias("t_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("t_b")), "b")
        .mapInArrow(compare, f"a {kind}, b {kind}"), "links")


def _rare_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``key``, ``id``, ``n`` and ``place``: shingles of which any documents to be linked share one.

    Under one order of all shingles, sets that are as similar as asked have one in common among
    the first ``n - ceil(percent * n / 100) + 1`` of each.  Frequent shingles come last in this
    order, so passages that many documents share bring few of them together.
    """
    def shingles(batches):
        for batch in small_batches(batches, 64):
            sets = [shingle_set(text, words) for text in batch.column(1).to_pylist()]
            sizes = np.array([len(x) for x in sets])
            row = pa.array(np.repeat(np.arange(len(sets)), sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(sets).view(np.int64)), *(batch.column(x).take(row) for x in ("id", "version")),
                 pa.array(np.repeat(sizes, sizes))], ["key", "id", "version", "n"])

    kind = texts.schema["id"].dataType.simpleString()
    each = texts.select("id", "text", "version").mapInArrow(shingles, f"key long, id {kind}, version long, n long")
    frequent = each.groupBy("key").count().where(F.col("count") > CROWD)
    order = Window.partitionBy("id", "version").orderBy(F.coalesce("count", F.lit(0)), "key")
    return (each.join(frequent, "key", "left").withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).select("key", "id", "n", "place"))


def _between_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the keys that still hold several components, with their ``component``.

    ``others`` is how many members of other components one meets under its key on average, and
    ``largest`` the component with most members there.
    """
    labelled = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = (labelled.groupBy("key", "component").count().groupBy("key")
               .agg(F.sum("count").alias("all"), F.sum(F.col("count") ** 2).alias("squares"),
                    F.count("*").alias("groups"), F.max(F.struct("count", "component")).alias("top"))
               .where("groups > 1")
               .select("key", (F.col("all") - F.col("squares") / F.col("all")).alias("others"), F.col("top.component").alias("largest")))
    return written(labelled.join(several, "key").select("key", "id", "n", "place", "component", "others", "largest"), "members")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                percent: int = 80) -> DataFrame:
    """Per row: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their shingle sets have a Jaccard similarity of ``percent`` or
    more; ``component_id`` is the smallest id reachable over links, and that document is kept.
    Texts that are null or have no words are linked with nothing.  Rows with the same id count as
    one document, a null id has no component, and an empty table gives an empty result.
    """
    rows = written(_sketch(docs, id_col, text_col, words), "sketches")
    nodes = written(rows.where("n > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("registers").alias("registers")), "nodes")

    size = 2 * BAND_ROWS
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * size + 1, size)) for i in range(BANDS)])
    bands = nodes.select("id", "n", F.explode(keys).alias("key"))
    shared = bands.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    members = written(bands.join(shared.select("key", "first"), "key"), "members")
    # Repeated rows would take several places in the order of shingles; other texts of an id stay.
    texts = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
                    .join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id", "version"]), "texts")

    closest = (members.where("id != first").groupBy("id", "first").count()
               .groupBy("id").agg(F.max(F.struct("count", "first")).alias("x")).select(F.col("id").alias("a"), F.col("x.first").alias("b")))
    links = _confirmed(closest, nodes, texts, words, percent)
    groups = written(connected_components(links), "components")
    members = _between_groups(members.select("key", "id", "n", F.lit(1).alias("place")), groups)
    in_crowds = members.where(F.col("others") > CROWD).select("id").distinct()
    rare = _rare_shingles(texts.join(in_crowds, "id", "left_semi"), words, percent)
    members = _between_groups(
        members.where(F.col("others") <= CROWD).select("key", "id", "n", "place").unionByName(rare), groups)

    # One of two documents from different components is not in the largest one of their key.
    one = members.where("component != largest").select("key", "id", "n", "place", "component")
    two = members.select("key", "id", "n", "place", "component").toDF("key", "b", "n_b", "place_b", "component_b")
    # What two sets can have in common from their first common shingle on, in the order of all.
    common = F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b")) + 1
    pairs = one.join(two, (one.key == two.key) & (F.col("component") != F.col("component_b"))
                     & ((100 + percent) * common >= percent * (F.col("n") + F.col("n_b"))))
    pairs = pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()
    links = links.unionByName(_confirmed(pairs, nodes, texts, words, percent))
    groups = written(connected_components(links), "components")

    of_set = nodes.select("digest", "id").join(groups, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    return rows.join(of_set, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))
