"""Document fingerprints by consistent weighted sampling, in DataFrame functions throughout."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Samples per fingerprint. The share of equal samples estimates the likeness of two texts.
SAMPLES = 32
#: Documents next to each other by id are dealt in this many groups at most.
MOST_GROUPS = 4096


def _sample(k: int) -> Column:
    """What a term offers to sample k, as one integer that sorts by the offer: its upper half
    holds the offer in units of 2^-23, its lower half stands for the pair (term, t), on which
    equal texts agree.

    A term of weight w offers log c - r * (t - b) - r, with t = floor(log w / r + b). Its draws
    are fixed by its 64-bit hash and k: r and c come from gamma distributions of shape two, b is
    uniform. Each is made of 21-bit parts of two hashes.
    """
    one, two = F.xxhash64("term", F.lit(2 * k)), F.xxhash64("term", F.lit(2 * k + 1))
    part = lambda bits, at: F.shiftrightunsigned(bits, at).bitwiseAND(F.lit((1 << 21) - 1)) + F.lit(0.5)
    gamma = lambda bits: F.lit(42 * log(2)) - F.ln(part(bits, 0) * part(bits, 21))
    r, c, b = gamma(one), gamma(two), part(one, 42) / float(1 << 21)
    t = F.floor(F.col("log_w") / r + b)
    low = F.lit((1 << 32) - 1)
    pair = (F.col("term").bitwiseAND(low) + t * F.lit(0x9E3779B1)).bitwiseAND(low)
    return F.shiftleft(F.floor((F.ln(c) + r * (b - 1 - t)) * float(1 << 23)), 32).bitwiseOR(pair)


def weighted_samples(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """(keys, samples): the fingerprint of each text as a list of 16-bit numbers.

    A text's terms are its words, lower-cased, weighted by how often they occur, and a mark for
    its end, so that an empty text has a fingerprint too. `keys` must tell rows apart; if they
    start with the column that the table is partitioned by, no text is shuffled.
    """
    words = F.split(F.concat(F.lower(text_col), F.lit(" ")), r"[^\p{L}\p{N}]+")
    weights = (texts.select(*keys, F.explode(words).alias("word"))
               .select(*keys, F.xxhash64("word").alias("term"))
               .groupBy(*keys, "term").agg(F.ln(F.count("*")).alias("log_w")))
    best = weights.groupBy(*keys).agg(*[F.min(_sample(k)).alias(f"s{k}") for k in range(SAMPLES)])
    return best.select(*keys, F.array(*[
        F.pmod(F.hash(F.pmod(f"s{k}", F.lit(1 << 32))), F.lit(1 << 16)).cast("int") for k in range(SAMPLES)]).alias("samples"))


def fingerprint(samples: Column | str) -> Column:
    """Samples as one string of hexadecimal digits."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Share of equal samples: an estimate of the generalised Jaccard similarity of two texts."""
    return sum((F.col(a)[k] == F.col(b)[k]).cast("int") for k in range(SAMPLES)) / float(SAMPLES)


def _in_order(rows: DataFrame) -> DataFrame:
    """Deal documents into groups of neighbouring ids: adds `part`, and `extra` rows.

    Each group also gets a copy of the document that follows its last one, so that a window
    over one group sees every document's successor.
    """
    n = rows.count()
    groups = max(1, min(MOST_GROUPS, n // 1_000))
    side = max(1, round(groups ** 0.5))
    cuts = F.array(*[F.lit(i / (side * side)) for i in range(1, side * side)]) if side > 1 else None
    if cuts is None:
        placed = rows.withColumn("part", F.lit(0))
    else:
        found = rows.agg(F.percentile_approx("id", cuts, F.lit(20_000)).alias("c")).first()["c"] or [0]
        coarse = F.lit(found[side - 1::side])
        fine = [found[i:i + side - 1] for i in range(0, len(found), side)]
        upper = F.size(F.filter(coarse, lambda c: c <= F.col("id")))
        lower = F.element_at(F.array(*[F.lit(f) for f in fine]), F.least(upper + 1, F.lit(len(fine))))
        placed = rows.withColumn("part", upper * side + F.size(F.filter(lower, lambda c: c <= F.col("id"))))
    # One row per group, MOST_GROUPS at most, so one task and a broadcast can hold them.
    order = Window.orderBy("part")
    ends = (placed.groupBy("part").agg(F.max("id").alias("id")).filter("id is not null")
            .select("id", F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy())).alias("also")))
    own = F.struct("part", F.lit(False).alias("extra"))
    copy = F.struct(F.col("also").alias("part"), F.lit(True).alias("extra"))
    return (placed.join(F.broadcast(ends), "id", "left")
            .select("id", "text", F.explode(F.when(F.col("also").isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("at"))
            .select("id", "text", "at.*"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """Fingerprint every whole text, and the text with its second half taken from the next one.

    The next document is the one with the next smaller id; after the last comes the first. The
    last floor(n / 2) characters of a text give way to as many from the start of the next (all,
    if it is shorter). Returns (id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited, near_next), one row per input row. A null text counts as empty; repeated ids
    stand in the order of their texts and null ids at the end.

    With `digests`, `edited_sha256` takes the place of `edited_text`, so that no text has to meet
    its fingerprint in another shuffle.
    """
    name = "edited_sha256" if digests else "edited_text"
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = Window.partitionBy("part").orderBy("extra", F.col("id").desc_nulls_last(), "text")
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.char_length("text") - half),
                      F.coalesce("next", F.lit("")).substr(F.lit(1), half))
    texts = (_in_order(rows).select("*", F.row_number().over(order).alias("n"), F.lead("text").over(order).alias("next"))
             .select("part", "n", "extra", "id", "text", edited.alias("edited")))
    both = F.when(F.col("extra"), F.array(F.struct(F.lit(0).alias("kind"), "text"))).otherwise(
        F.array(F.struct(F.lit(0).alias("kind"), "text"), F.struct(F.lit(1).alias("kind"), F.col("edited").alias("text"))))
    samples = weighted_samples(texts.select("part", "n", F.inline(both)), ["part", "n", "kind"], "text")
    pairs = samples.groupBy("part", "n").agg(
        F.max(F.when(F.col("kind") == 0, F.col("samples"))).alias("own"), F.max(F.when(F.col("kind") == 1, F.col("samples"))).alias("changed"))
    pairs = pairs.withColumn("following", F.lead("own").over(Window.partitionBy("part").orderBy("n")))
    return (texts.filter(~F.col("extra")).select("part", "n", "id", F.char_length("text").cast("long").alias("n_chars"), (F.sha2("edited", 256) if digests else F.col("edited")).alias(name))
            .join(pairs, ["part", "n"])
            .select(F.col("id").alias(id_col), "n_chars", name, fingerprint("own").alias("fingerprint"),
                    fingerprint("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"),
                    F.coalesce(likeness("own", "following"), F.lit(0.0)).alias("near_next")))
