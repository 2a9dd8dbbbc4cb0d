"""Near-duplicate documents, as links or as groups, by an exact Jaccard join with adaptive prefixes.

1. One pass finds the documents with equal shingle sets, and estimates how frequent shingles are.
2. A second pass posts each document's prefix of rare shingles, and drops those that no other has.
3. Two documents are candidates if they share as many prefix shingles as the larger one demands.
   Candidates are verified on their whole sets, each pair once.

To find groups, near copies are never expanded into pairs. Documents first try the leader of their
shingles, which joins most of a group with one link each. A group without such a centre is joined
through random samples of its members, which grow while they find links. Only documents that still
lie in different components are then compared exhaustively, so no link that matters is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sized
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log2,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from scholarweave.llm import parcels
from scholarweave.llm.arrays import iter_blocks, positions_in_segments, find_runs
from scholarweave.llm.corpus import (
    StagedResult,
    get_texts_by_id,
    hint_shuffle_hash,
    staged_work,
    text_or_empty,
    unwrap_rows,
)
from scholarweave.llm.prefixes import (
    MAX_MATCHES,
    PrefixScheme,
    shingle_to_cell,
    frequency_classes,
    shingle_sets,
)
from scholarweave.llm.verification import verify
from scholarweave.operators.components import find_roots
from scholarweave.plans.combining import union_all
from scholarweave.plans.partitioning import repartition_if_small
from scholarweave.plans.ranking import top_n_per_group
from scholarweave.plans.skew import HotKeys, salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

BLOCK_BYTES = 32 * 2**20
# The holders of one shingle are compared in slices of this many.
HOLDERS_PER_SLICE = 1_000
# Before that, more holders than this meet in random samples, which at first are of this size.
FIRST_SAMPLE = 48

_POSTING_LAYOUT = parcels.RecordLayout(
    shingle=np.uint64,
    id=np.int64,
    size=np.int32,
    place=np.int32,
    demand=np.int8,
    hot=np.int8,
)
_POSTING_SCHEMA = "shingle bigint, id bigint, size int, place int, demand tinyint"
_POSTING_FIELDS = ("size", "id", "place", "demand", "component")
_SIDES = ("own", "other")

_SUMMARY_TYPES = {
    "id": pa.int64(),
    "digest": pa.binary(),
    "cell": pa.int32(),
    "count": pa.int64(),
}
_SUMMARY_SCHEMA = "id bigint, digest binary, cell int, count bigint"


def _summarise_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Rows ``(id, digest, count)`` of sets, and ``(cell, count)`` of shingles that recur."""

    def rows(**given: Sized) -> pa.RecordBatch:
        columns = [
            given.get(name, [None] * len(given["count"])) for name in _SUMMARY_TYPES
        ]
        return pa.record_batch(columns, pa.schema(_SUMMARY_TYPES))

    for block in iter_blocks(batches, BLOCK_BYTES):
        shingles = []
        for documents in block:
            sets = shingle_sets(documents["text"], width)
            digests = [xxhash.xxh3_128_digest(members) for members in sets]
            yield rows(
                id=documents["doc_id"], digest=digests, count=list(map(len, sets))
            )
            shingles.append(np.concatenate(sets))
        shingles = np.concatenate(shingles)
        shingles.sort()
        again = shingles[1:][shingles[1:] == shingles[:-1]]
        heads, repeats = find_runs(again)
        yield rows(cell=shingle_to_cell(again[heads]), count=repeats + 1)


def _emit_prefix_postings(
    batches: Iterator[pa.RecordBatch],
    width: int,
    threshold: Fraction,
    classes: Broadcast,
    buckets: int,
    exchange: parcels.Exchange,
) -> Iterator[pa.RecordBatch]:
    scheme = PrefixScheme(threshold, classes.value)
    hot_class = math.log2(parcels.RECORDS_PER_BUCKET / 16)
    for block in iter_blocks(batches, BLOCK_BYTES):
        parts = []
        for documents in block:
            sets = shingle_sets(documents["text"], width)
            prefixes, demands = zip(*map(scheme.prefix, sets), strict=True)
            lengths = np.array(list(map(len, prefixes)))
            shingles = np.concatenate(prefixes)
            parts.append(
                {
                    "shingle": shingles,
                    "id": np.repeat(documents["doc_id"].to_numpy(), lengths),
                    "size": np.repeat(
                        np.array(list(map(len, sets)), np.int32), lengths
                    ),
                    "place": positions_in_segments(lengths).astype(np.int32),
                    "demand": np.repeat(np.array(demands, np.int8), lengths),
                    "hot": scheme.classes[shingle_to_cell(shingles)] >= hot_class,
                }
            )
        postings = _POSTING_LAYOUT.concatenate(parts)
        # A hot shingle is known to be shared, so its postings need not meet in one bucket.
        address = postings["shingle"] + (postings["id"] * postings["hot"]).view(
            np.uint64
        )
        yield exchange.send(postings, parcels.hash_to_bucket(address, buckets))


def _filter_shared_postings(bucket: pa.Table) -> pa.Table:
    postings = _POSTING_LAYOUT.unpack_all(bucket["parcel"])
    order = np.argsort(postings["shingle"])
    _, holders = find_runs(postings["shingle"][order])
    shared = np.repeat(holders > 1, holders) | (postings.pop("hot")[order] != 0)
    postings["shingle"] = postings["shingle"].view(np.int64)
    return pa.table(parcels.select(postings, np.sort(order[shared])))


class _JaccardJoin:
    """The steps of one join. Postings have ``shingle`` and the fields of ``_HOLDER``."""

    def __init__(self, documents: DataFrame, width: int, threshold: float):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words positive"
            )
        self._texts = get_texts_by_id(documents)
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._tried: list[DataFrame] = []

    def sets_and_postings(self) -> tuple[DataFrame, DataFrame]:
        """``(doc_id, n_shingles, id)`` with the first ``id`` that has that set; their postings."""
        overview = self._texts.mapInArrow(
            partial(_summarise_shingles, width=self._width), _SUMMARY_SCHEMA
        )
        is_set = col("id").isNotNull()
        prefix = ceil(col("count") * float(1 - self._threshold)) + MAX_MATCHES
        sizes = array(count_if(is_set), F.sum(when(is_set, prefix)))
        overview, (n_sets, n_postings) = materialize_measured(overview, sizes)

        sets = overview.filter(is_set).select(
            col("id").alias("doc_id"), "digest", "count"
        )
        equal = sets.filter(col("count") > 0).groupBy("digest")
        repeated = equal.agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
        repeated = materialize(repeated.filter(col("copies") > 1))
        sets = HotKeys.find(sets, ["digest"], size=n_sets).join(sets, repeated, "left")
        first = coalesce("first", "doc_id")
        sets = materialize(
            sets.select("doc_id", "count", first).toDF("doc_id", "n_shingles", "id")
        )

        cells = overview.filter(~is_set).groupBy("cell").sum("count").toArrow()
        classes = frequency_classes(*(column.to_numpy() for column in cells.columns))
        buckets = parcels.get_bucket_count(n_postings or 0)
        exchange = parcels.Exchange.to(_POSTING_LAYOUT, buckets)
        post = partial(
            _emit_prefix_postings,
            width=self._width,
            threshold=self._threshold,
            classes=self._texts.sparkSession.sparkContext.broadcast(classes),
            buckets=buckets,
            exchange=exchange,
        )
        posted = exchange.deliver(self._texts.mapInArrow(post, parcels.PARCEL_SCHEMA))
        shared = posted.groupBy("bucket").applyInArrow(
            _filter_shared_postings, _POSTING_SCHEMA
        )
        copies = sets.filter(col("doc_id") != col("id")).select(
            col("doc_id").alias("id")
        )
        return sets, shared.join(hint_shuffle_hash(copies), "id", "anti")

    def all_links(self, postings: DataFrame) -> DataFrame:
        """``(members, similarity)`` for every linked pair of documents with postings."""
        postings, hot, texts = self._prepared(postings)
        postings, _ = self._unsettled(
            postings, postings.select("id", "component").limit(0), hot
        )
        candidates = self._matching_enough(self._across_components(postings), postings)
        return self._verified(candidates, texts)[0]

    def components(self, postings: DataFrame) -> DataFrame:
        """``(id, component)`` for the documents that have a link, named by the smallest id."""
        linked = self._connected(postings)
        names = linked.groupBy("component").agg(F.min("id").alias("smallest"))
        named = salted_join(linked, names, ["component"], linked.count())
        return named.select("id", col("smallest").alias("component"))

    def _connected(self, postings: DataFrame) -> DataFrame:
        """The same with any one member as ``component``, which is all that the search needs."""
        postings, hot, texts = self._prepared(postings)
        components = self._merge(None, self._with_leaders(postings, hot), texts)
        postings, unmet = self._unsettled(postings, components, hot)
        sample = FIRST_SAMPLE
        while unmet and unmet > 2 * sample:
            candidates = self._matching_enough(
                self._within_samples(postings, sample), postings
            )
            merged = self._merge(components, candidates, texts)
            if merged is components:
                break
            components, sample = merged, 4 * sample
            postings, unmet = self._unsettled(postings, components, hot)
        if unmet is None:
            return components
        candidates = self._matching_enough(self._across_components(postings), postings)
        return self._merge(components, candidates, texts)

    def _prepared(self, postings: DataFrame) -> tuple[DataFrame, HotKeys, DataFrame]:
        """Written postings, their hot shingles, and their holders' texts."""
        postings, size = materialize_measured(postings)
        hot = HotKeys.find(postings, ["shingle"], size=size)
        holders = hint_shuffle_hash(
            postings.select(col("id").alias("doc_id")).distinct()
        )
        texts = materialize(self._texts.join(holders, "doc_id", "semi"))
        return postings.withColumn("component", col("id")), hot, texts

    def _with_leaders(self, postings: DataFrame, hot: HotKeys) -> DataFrame:
        """One candidate for each document: the leader whom it matches most often.

        A shingle's leader has it earliest, so it has the fewest rarer shingles of its own.
        """
        earliest = F.min(struct("place", "id", _posting_struct().alias("holder")))[
            "holder"
        ]
        leaders = postings.groupBy("shingle").agg(earliest.alias("other"))
        met = hot.join(
            postings.select("shingle", _posting_struct().alias("own")), leaders
        )
        matches = (
            self._in_prefixes(met, _required_matches())
            .groupBy("own.id", "other.id", _required_matches())
            .count()
        )
        enough = matches.toDF("own", "other", "demand", "matches").filter(
            "matches >= demand"
        )
        best = min_by("other", struct(-col("matches"), "other"))
        chosen = enough.groupBy("own").agg(best.alias("other"))
        return chosen.select(
            sort_array(array("own", "other")).alias("members")
        ).distinct()

    def _unsettled(
        self, postings: DataFrame, components: DataFrame, hot: HotKeys
    ) -> tuple[DataFrame, int | None]:
        """The postings of shingles that several components hold, and the largest ``n_unmet``.

        A posting is ``apart`` if its component is not the one with most holders of its shingle.
        ``n_unmet`` counts such holders that have the shingle early enough to link with each other.
        """
        labelled = postings.select("shingle", *_POSTING_FIELDS).drop("component")
        labelled = labelled.join(hint_shuffle_hash(components), "id", "left")
        previous = lag("shingle").over(Window.partitionBy("id").orderBy("place"))
        component = coalesce("component", "id")
        labelled = labelled.withColumns({"component": component, "previous": previous})
        spare = float((1 - self._threshold) / (1 + self._threshold)) * col("size")
        parts = labelled.groupBy("shingle", "component").agg(
            F.count("*").alias("count"), count_if(col("place") <= spare).alias("early")
        )
        shingles = parts.groupBy("shingle").agg(
            F.sum("count").alias("n_holders"),
            (F.sum("count") - F.max("count")).alias("n_apart"),
            (F.sum("early") - F.max("early")).alias("n_unmet"),
            F.max(struct("count", "component"))["component"].alias("largest"),
        )
        mixed = hot.join(labelled, shingles.filter(col("n_apart") > 0))
        mixed = mixed.withColumn("apart", col("component") != col("largest")).drop(
            "largest"
        )
        return materialize_measured(mixed, F.max("n_unmet"))

    def _within_samples(self, postings: DataFrame, size: int) -> DataFrame:
        """The ids of the pairs that meet when crowded shingles' holders are dealt into samples.

        The number of samples is a power of two, so that the same pairs meet at every shingle.
        """
        samples = F.pow(lit(2), floor(log2(col("n_holders") / size))).cast("long")
        sample = pmod(xxhash64("id", lit(size)), samples)
        crowded = repartition_if_small(postings, "id").filter(col("n_unmet") > size)
        dealt = crowded.select("shingle", sample, _posting_struct("previous"))
        key = ["shingle", "sample"]
        met = dealt.toDF(*key, "own").join(dealt.toDF(*key, "other"), key)
        return self._pairs(met.filter("own.id < other.id"))

    def _across_components(self, postings: DataFrame) -> DataFrame:
        """The ids of all pairs whose shortest prefixes meet, which those of linked documents do.

        Of two components, at least one is not the shingle's largest.
        """
        n_rows, n_columns = (
            ceil(col(count) / HOLDERS_PER_SLICE) for count in ("n_apart", "n_holders")
        )
        postings = repartition_if_small(postings, "id")
        apart = postings.filter("apart").select(
            "shingle",
            _posting_struct("previous").alias("own"),
            pmod(xxhash64("id"), n_rows).alias("row"),
            explode(sequence(lit(0), n_columns - 1)).alias("column"),
        )
        everyone = postings.select(
            "shingle",
            _posting_struct("previous").alias("other"),
            "apart",
            explode(sequence(lit(0), n_rows - 1)).alias("row"),
            pmod(xxhash64("id"), n_columns).alias("column"),
        )
        met = apart.join(everyone, ["shingle", "row", "column"])
        return self._pairs(met.filter("NOT apart OR own.id < other.id"))

    def _pairs(self, met: DataFrame) -> DataFrame:
        """Each pair's ids, once. Holders with the same previous shingle have met there already."""
        anew = met.filter("(own.previous = other.previous) IS NOT TRUE")
        ids = least("own.id", "other.id"), greatest("own.id", "other.id")
        return (
            self._in_prefixes(anew, lit(1))
            .select(*ids)
            .toDF("own_id", "other_id")
            .distinct()
        )

    def _matching_enough(self, pairs: DataFrame, postings: DataFrame) -> DataFrame:
        """The untried pairs whose lengthened prefixes share what the larger set demands.

        All prefixes are in one order. So if the last demanded match lies within both, all do.
        """
        if self._tried:
            pairs = pairs.join(
                union_all(self._tried).toDF(*pairs.columns), pairs.columns, "anti"
            )
        pairs, size = materialize_measured(pairs)
        pairs = repartition_if_small(pairs, *pairs.columns)
        listed = sort_array(collect_list(struct("place", "shingle")))
        prefixes = postings.groupBy("size", "id", "demand").agg(
            listed["place"].alias("places"), listed["shingle"].alias("shingles")
        )
        prefixes = prefixes.select("id", struct("*"))
        met = pairs
        for side in _SIDES:
            hot = HotKeys.find(pairs, [f"{side}_id"], size=size)
            met = hot.join(met, prefixes.toDF(f"{side}_id", side))

        # As a generator's output the match is worked out once, and not anew for each condition.
        common = array_intersect("own.shingles", "other.shingles")
        met = met.withColumn("match", explode(F.slice(common, _required_matches(), 1)))
        for side in _SIDES:
            turn = array_position(f"{side}.shingles", col("match")).cast("int")
            met = met.filter(
                self._in_prefix(
                    side, element_at(f"{side}.places", turn), _required_matches()
                )
            )
        return met.select(array("own.id", "other.id").alias("members"))

    def _in_prefixes(self, met: DataFrame, matches: Column) -> DataFrame:
        """The meetings of two components that lie within both holders' prefixes."""
        own, other = (self._in_prefix(s, col(s)["place"], matches) for s in _SIDES)
        return met.filter(
            (col("own.component") != col("other.component")) & own & other
        )

    def _in_prefix(self, side: str, place: Column, matches: Column) -> Column:
        """Whether a place can hold one of the first ``matches`` shingles that a link shares."""
        share = self._threshold / (1 + self._threshold)
        sizes = col("own.size").cast("long") + col("other.size")
        most = col(side)["size"].cast("long") - greatest(place - matches + 1, lit(0))
        return most * share.denominator >= sizes * share.numerator

    def _verified(
        self, candidates: DataFrame, texts: DataFrame
    ) -> tuple[DataFrame, int]:
        """``(members, similarity)`` for the candidates that link, and their number."""
        pairs, links, size = verify(candidates, texts, self._width, self._threshold)
        self._tried.append(pairs.select(*(col("members")[end] for end in (0, 1))))
        return links, size

    def _merge(
        self, components: DataFrame | None, candidates: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Verify candidates, and merge the components that they link."""
        links, size = self._verified(candidates, texts)
        pairs = links.select("members")
        if components is not None:
            if not size:
                return components
            pairs = pairs.union(components.select(array("id", "component")))
        rooted, _ = find_roots(pairs)
        return materialize(rooted.toDF("id", "component"))


def _posting_struct(*more: str) -> Column:
    return struct(*_POSTING_FIELDS, *more)


def _required_matches() -> Column:
    """The matches that the larger of two sets demands."""
    return greatest("own", "other")["demand"]


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for a table with ``doc_id`` and ``text``.

    Two documents link if the Jaccard index of their ``shingle_sets`` is ``threshold`` or more; the
    comparison is in integers. ``component_id`` is the smallest id that a document reaches by links,
    its own included. Shingles are told apart by 64-bit hashes.

    Texts are used whole. A null or empty text has no shingles and no links. Rows without an id are
    left out, and a repeated id gives one row, for its greatest text. Other columns are ignored. An
    empty table stays empty.
    """
    with staged_work(documents.sparkSession) as result:
        join = _JaccardJoin(documents, shingle_words, threshold)
        sets, postings = join.sets_and_postings()
        labelled = salted_join(
            sets, join.components(postings), ["id"], sets.count(), "left"
        )
        component = coalesce("component", "id").alias("component_id")
        return result.keep(labelled.select("doc_id", "n_shingles", component))


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """The whole join: ``(doc_id, n_shingles, class_id)`` and ``(class_id, other_id, similarity)``.

    Documents with equal sets form a class, named after its smallest id. Every link between two
    classes is listed once, from the smaller. That is quadratic in a group of near copies, which
    ``near_duplicate_groups`` is not; links and odd input are as described there.
    """
    classes = StagedResult(documents.sparkSession)
    with staged_work(documents.sparkSession) as links:
        join = _JaccardJoin(documents, shingle_words, threshold)
        sets, postings = join.sets_and_postings()
        ends = col("members")[0].alias("class_id"), col("members")[1].alias("other_id")
        return (
            classes.keep(sets.withColumnRenamed("id", "class_id")),
            links.keep(join.all_links(postings).select(*ends, "similarity")),
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """One row, unchanged, for each of the ``near_duplicate_groups``: that with the smallest id.

    Of several rows with that id the one with the greatest text stays. Rows without an id go.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, threshold)
    firsts = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    staying = rows.join(firsts, "doc_id", "semi")
    order = [text_or_empty("row.text").desc(), xxhash64(to_json("row"))]
    return unwrap_rows(top_n_per_group(staying, ["doc_id"], order, 1), {})
