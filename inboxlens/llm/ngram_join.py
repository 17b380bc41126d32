"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Two documents can only reach the similarity if they share some tokens among the first of
each, whichever fixed order the tokens are put in.  The join uses several orders at once:

1. One pass over the texts gives each document its set's size and identity, and finds the
   tokens that many documents share.  Every order puts those last, so a passage found
   everywhere does not bring unrelated documents together.
2. A second pass sends only the first tokens under one order; documents that share too few
   of them with any other set are done.
3. The rest are linked in two rounds.  First each set is compared with one partner per
   order, that with the same first token.  Then the tokens of all remaining sets are put in
   several orders, each with the rarer tokens first, and the pairs of sets from different
   components that share one of their first tokens under *every* order are compared.

A large group of near copies thus costs one comparison a member instead of one a pair.  The
edits that fall just short of the similarity with their original have so many tokens of their
own that those alone are their first tokens, so they don't meet one another either.

Tokens are 64-bit hashes; a wrong link needs hundreds of colliding shingles at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from inboxlens.llm.graph import connected_components
from inboxlens.llm.shingles import mix, shingle_set
from inboxlens.sources.storage import materialize, new_run_path

# Tokens handled at once when those that repeat within a batch of documents are counted.
TOKENS_AT_ONCE = 4_000_000
ORDERS = 3
# One part in so many of a set must lie among the first tokens that it shares when all are sent.
COARSE = 16
# Sizes of sets are told apart in steps of this ratio.
SIZE_STEP = 1.0625


def _identity(tokens: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int(np.uint64(xxh3_64_intdigest(tokens.tobytes())).astype(np.int64))


def _profiles(shingle_words: int):
    """Per document its set's size and identity; per batch the tokens that several sets share."""

    def repeated(sets: dict[int, np.ndarray]) -> pd.DataFrame:
        tokens, copies = np.unique(np.concatenate(list(sets.values())), return_counts=True)
        shared = copies > 1
        return pd.DataFrame({"doc_id": None, "token": tokens[shared].view(np.int64), "copies": copies[shared]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, np.ndarray] = {}
        size = 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tokens = shingle_set(text, shingle_words)
                key = _identity(tokens)
                rows.append((doc_id, len(tokens), key))
                if key not in held and len(tokens):
                    held[key] = tokens
                    size += len(tokens)
                if size > TOKENS_AT_ONCE:
                    yield repeated(held).reindex(columns=["doc_id", "n", "set_id", "token", "copies"])
                    held, size = {}, 0
            yield pd.DataFrame(rows, columns=["doc_id", "n", "set_id"]).reindex(
                columns=["doc_id", "n", "set_id", "token", "copies"]
            )
        if held:
            yield repeated(held).reindex(columns=["doc_id", "n", "set_id", "token", "copies"])

    return run


def least_shared(n: int, part: int) -> int:
    """How many first tokens two sets share at least, if the smaller one has ``n`` tokens."""
    return max(1, n // part)


def first_tokens(tokens: np.ndarray, common: np.ndarray, order: int, percent: int, part: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens a set must be found by under one order, and which of them are common.

    ``common`` is the sorted list of tokens that the order puts last.  A set of n tokens that
    reaches the similarity with another has at most ``n - ceil(n * percent / 100)`` tokens that
    the other lacks.  So among this many first tokens and ``least_shared(n, part)`` more, both sets
    have the first ones that they share.
    """
    n = len(tokens)
    count = n - -(-n * percent // 100) + least_shared(n, part)
    last = np.zeros(n, bool)
    if len(common):
        last = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens
    rank = (mix(tokens, order + 1) >> np.uint64(1)) | (last.astype(np.uint64) << np.uint64(63))
    chosen = np.argpartition(rank, count - 1)[:count] if count < n else np.arange(n)
    return tokens[chosen], last[chosen]


def _postings(shingle_words: int, percent: int, common):
    """Per set its first rare tokens under order 0, and how many first tokens are common ones.

    Copies within a batch are sent once.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: dict[int, tuple] = {}
            for text in batch["text"]:
                tokens = shingle_set(text, shingle_words)
                key = _identity(tokens)
                if len(tokens) and key not in rows:
                    chosen, last = first_tokens(tokens, common.value, 0, percent, COARSE)
                    rows[key] = (key, len(tokens), len(chosen), int(last.sum()), chosen[~last].view(np.int64))
            yield pd.DataFrame(list(rows.values()), columns=["set_id", "n", "sent", "common", "tokens"])

    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["set_id"], batch["text"]):
                tokens = shingle_set(text, shingle_words)
                same = _identity(tokens) == key  # another text may carry the same doc_id
                rows.append((len(tokens), tokens.tobytes() if same else None))
            yield batch[["set_id", "typical"]].join(pd.DataFrame(rows, columns=["n", "tokens"], index=batch.index)).dropna()

    return run


def _lowest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first token of each set under each order, common tokens included."""
    for batch in batches:
        rows = []
        for key, typical, raw in zip(batch["set_id"], batch["typical"], batch["tokens"]):
            tokens = np.frombuffer(raw, np.uint64)
            for order in range(ORDERS + 1):
                rows.append((key, typical, order, int(tokens[np.argmin(mix(tokens, order + 1))].astype(np.int64))))
        yield pd.DataFrame(rows, columns=["set_id", "typical", "ordering", "token"])


def _single_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per token of each set."""
    for batch in batches:
        part = batch["n"].cumsum() // TOKENS_AT_ONCE
        for _, sets in batch.groupby(part):
            rows = sets[["set_id", "n"]].loc[sets.index.repeat(sets["n"])]
            yield rows.assign(token=np.frombuffer(b"".join(sets["tokens"]), np.int64))


def ranked_tokens(tokens: DataFrame, percent: int) -> DataFrame:
    """The first tokens of each set, with their places under every order.

    Takes ``set_id, n, token`` with all ``n`` tokens of each set.  An order puts tokens in
    classes by the number of sets that have them, rare ones first, and shuffles each class.
    Tokens of one set alone come before all others, so counting them is enough.
    """
    spread = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    known = tokens.join(spread, "token").select("set_id", "n", "token", F.floor(F.log2("sets")).alias("rarity"))
    known = known.repartition("set_id")  # before the orders' hashes are added to every row
    own = F.col("n") - F.count("*").over(Window.partitionBy("set_id"))
    places = [
        (own + F.row_number().over(Window.partitionBy("set_id").orderBy("rarity", F.xxhash64("token", F.lit(order)), "token"))).alias(f"place_{order}")
        for order in range(ORDERS)
    ]
    nearest = F.least(*(f"place_{order}" for order in range(ORDERS)))
    return known.select("set_id", "n", "token", *places).where(nearest <= F.expr(f"n - ceil(n * {percent} / 100) + 1"))


def pairs_by_first_tokens(ranked: DataFrame, order: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets in different groups that share a first token under ``order``.

    Sets of x and y tokens that reach the similarity share at least
    ``s = ceil(percent * (x + y) / (100 + percent))`` of them.  The first one that they share has
    s - 1 others behind it in both, so its place is at most x - s + 1 and y - s + 1.  The larger
    set looks for each class of smaller sizes with the tokens that this class leaves it.
    """
    share, step = percent / (100 + percent), f"ln({SIZE_STEP}D)"
    first = ranked.select("token", "set_id", "n", "g", F.col(f"place_{order}").alias("place"))
    small = first.where(f"place <= n - 2 * n * {share}D + 1.001").withColumn("size", F.expr(f"floor(ln(n) / {step})"))
    large = first.withColumn(
        "size", F.explode(F.expr(f"sequence(floor(ln(ceil(n * {percent} / 100)) / {step}), floor(ln(n) / {step}))"))
    ).where(f"place <= n - (n + pow({SIZE_STEP}D, size)) * {share}D + 1.001")
    x, y = (side.select("token", "size", *(F.col(c).alias(f"{c}_{name}") for c in ("set_id", "n", "g", "place"))) for side, name in ((small, "x"), (large, "y")))
    shared = f"ceil({percent} * (n_x + n_y) / {100 + percent})"
    return (
        x.join(y, ["token", "size"])
        .where("g_x <> g_y and (n_x < n_y or n_x = n_y and set_id_x < set_id_y)")
        .where(f"place_x <= n_x - {shared} + 1 and place_y <= n_y - {shared} + 1")
        .select(F.col("set_id_x").alias("a"), F.col("set_id_y").alias("b")).distinct()
    )


def _similar(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for x, y in zip(batch["a_tokens"], batch["b_tokens"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.loc[np.array(kept, bool), ["a", "b"]]

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets reach the similarity."""
    with_b = pairs.join(sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("b_tokens")), "b")
    both = with_b.join(sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("a_tokens")), "a")
    return both.select("a", "b", "a_tokens", "b_tokens").mapInPandas(_similar(percent), "a long, b long")


def ngram_jaccard_join(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75, max_common: int = 1 << 20
) -> DataFrame:
    """Groups documents that are linked by a shingle similarity of ``percent`` or more.

    Uses ``doc_id`` and ``text`` of ``docs``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_shingles`` (distinct shingles of ``shingle_words`` words; a
    shorter text is one shingle) and ``component_id``, the smallest ``doc_id`` reachable by
    links.  No link is missed, and there is no cap on partners.

    A null or blank text has no shingles and is linked with nothing, not even another blank
    one.  A row without ``doc_id`` gets a null component and links with nothing.  Repeated
    rows come back as often as they came.  An empty table gives an empty result.

    ``max_common`` bounds the list of common tokens that every task gets.  It only shapes the
    token orders: at most that many tokens can be as frequent as the ones it lists.
    """
    spark = docs.sparkSession
    folder = new_run_path(spark, "ngram-join")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = texts.where("doc_id is not null")

    # Ids travel as text: pandas would round large ones beside a null.
    schema = "doc_id string, n long, set_id long, token long, copies long"
    profile = texts.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(_profiles(shingle_words), schema)
    profile = materialize(profile.withColumn("doc_id", F.col("doc_id").cast("long")), f"{folder}/profiles")
    rows = profile.where("token is null")
    total = rows.agg(F.sum("n")).first()[0] or 0
    common_tokens = (
        profile.where("token is not null").groupBy("token").agg(F.sum("copies").alias("copies"))
        .where(F.col("copies") >= max(2, total // max_common)).select("token").toPandas()["token"]
    )
    common = spark.sparkContext.broadcast(np.sort(common_tokens.to_numpy(np.int64).view(np.uint64)))

    postings = keyed.mapInPandas(
        _postings(shingle_words, percent, common), "set_id long, n int, sent int, common int, tokens array<long>"
    )
    # Of the sets with a token, those next in size tell whether any other one is near enough in size.
    by_size = Window.partitionBy("token").orderBy("n", "set_id")
    smaller, larger = (step(F.struct("n", "set_id")).over(by_size) for step in (F.lag, F.lead))
    shared = (
        postings.select("set_id", "n", "sent", "common", F.explode_outer("tokens").alias("token"))
        .withColumn("token", F.coalesce("token", F.xxhash64("set_id")))  # a set of common tokens meets nobody here
        .withColumn("smaller", smaller).withColumn("larger", larger)
        .withColumn("met", F.expr(
            f"coalesce(smaller.set_id <> set_id and 100L * smaller.n >= {percent} * n, false)"
            f" or coalesce(larger.set_id <> set_id and 100L * n >= {percent} * larger.n, false)"
        ))
        .withColumn("needed", F.expr(f"greatest(1, ceil(n * {percent} / 100) div {COARSE})"))
        .where("common >= needed or met")
        .groupBy("set_id", "needed", "sent", "common").agg((F.count_if("met") + F.col("common")).alias("found"))
        .where("found >= needed").select("set_id", (F.col("found") / F.col("sent")).alias("typical"))
    )
    classes = rows.where("n > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    wanted = materialize(shared.join(classes, "set_id"), f"{folder}/wanted")
    sets = materialize(
        keyed.join(wanted, "doc_id").select("set_id", "typical", "text")
        .mapInPandas(_sets(shingle_words), "set_id long, typical double, n long, tokens binary").dropDuplicates(["set_id"]),
        f"{folder}/sets",
    )

    lowest = materialize(sets.mapInPandas(_lowest, "set_id long, typical double, ordering int, token long"), f"{folder}/lowest")
    # The partner is the set with the fewest tokens of its own: the original, if others are edits of it.
    hubs = lowest.groupBy("ordering", "token").agg(F.max(F.struct("typical", "set_id")).alias("hub")).select("ordering", "token", F.col("hub.set_id").alias("b"))
    stars = lowest.join(hubs, ["ordering", "token"]).where("set_id <> b").select(F.col("set_id").alias("a"), "b")
    links = materialize(_verified(stars.distinct(), sets, percent), f"{folder}/star-links")
    groups = connected_components(links, f"{folder}/star-groups")

    tokens = materialize(
        sets.select("set_id", "n", "tokens").mapInPandas(_single_tokens, "set_id long, n long, token long"), f"{folder}/tokens"
    )
    first = materialize(ranked_tokens(tokens, percent), f"{folder}/first").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    first = first.withColumn("g", F.coalesce("component", "set_id")).drop("component")
    apart = first.groupBy("token").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low <> high")
    ranked = materialize(first.join(apart, "token", "left_semi"), f"{folder}/ranked")
    candidates = materialize(pairs_by_first_tokens(ranked, 0, percent), f"{folder}/candidates-0")
    for order in range(1, ORDERS):
        met = candidates.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        pairs = pairs_by_first_tokens(ranked.join(met, "set_id", "left_semi"), order, percent)
        candidates = materialize(candidates.join(pairs, ["a", "b"], "left_semi"), f"{folder}/candidates-{order}")
    more = _verified(candidates, sets, percent)
    linked = connected_components(links.union(more), f"{folder}/groups")

    class_groups = classes.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component")
    )
    class_groups = materialize(class_groups, f"{folder}/classes")
    names = class_groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = class_groups.join(names, "component").select("set_id", "component_id")
    return rows.join(
        named, (rows.set_id == named.set_id) & (rows.n > 0) & rows.doc_id.isNotNull(), "left"
    ).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
