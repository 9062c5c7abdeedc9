"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Everything here is DataFrame functions and Spark's own machine learning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

#: Words next to a candidate that speak for a secret, and words that speak against one.
_FOR = "token|secret|secret.?key|passw(?:or)?d|passphrase|pwd|api.?key|access.?key|private.?key|auth|bearer|credential"
_AGAINST = "sha-?[0-9]|md5|commit|checksum|digest|hash|uuid|guid|etag|revision|version|order|invoice|card|phone|isbn|example|placeholder"
#: Characters of keys and tokens; a candidate is a run of 16 or more with a digit in it.
_KEY = "A-Za-z0-9+/_-"
_LONG = f"(?=[{_KEY}]{{16}})(?=[A-Za-z+/_.-]*+[0-9])"
#: Web tokens have three such parts with dots between them, which are one candidate.
_CANDIDATE = f"^{_LONG}[{_KEY}]+(?:(?:\\.[{_KEY}]{{16,}}+){{2}}|={{0,2}})"
#: Behind a secret's name and a sign, any value of six or more characters is a candidate.
_VALUE = "[^\\s\"'`,;&<>(){}\\[\\]|=:\\\\]"
_SIGN = "[=:]\\s{0,2}[\"'`]?"
_NAME = f"(?i:{_FOR})[\"'`]?\\s{{0,2}}{_SIGN}"
_NAMED_CANDIDATE = f"^{_VALUE}{{5,}}(?![.?]){_VALUE}={{0,2}}"
_START = f"(?<![{_KEY}])(?<![{_KEY}]{{16}}\\.){_LONG}|(?<={_SIGN})(?={_VALUE}{{6}})(?<={_NAME})"
#: A private key with its frame, which says what it is; its lines alone would be many candidates.
_FRAMED = ("-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY-----"
           "(?:[\\s\\S]{1,20000}?-----END [A-Z0-9 ]{0,40}PRIVATE KEY-----|(?:\\s+[A-Za-z0-9+/=]{30,100}){0,400}+)")
#: Folders and files that mostly hold made-up or generated values.
_PATH = "test|spec|example|sample|fixture|mock|demo|doc|lock"
#: Common words of identifiers, paths and prose; secrets contain hardly any.
_WORDS = ("account action address agent android apache application archive article asset backup banner basic branch "
          "browser bucket build button cache center change channel class client cloud cluster color column comment "
          "common company component config connect console container content context control cookie count country "
          "create custom data database date debug default delete design desktop detail device direct display document "
          "domain download driver editor email enable engine error event example export feature field file filter "
          "folder format frame function gallery general global google group handle header height home html http icon "
          "image import index info input install internal item java json label language layout level library license "
          "line link list load local login main manager media member menu message method mobile model module name "
          "network number object office option order output package page param partner password path phone place "
          "player plugin point policy post preview print private process product profile program project provider "
          "public query read record release remote report request resource response result script search section "
          "secure select server service session setting simple site size source start state static status storage "
          "store string style submit support system table target template test text theme time title token track "
          "type update upload user value version video view width window word work your").split()
_PAIRS = "th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le|ve|co|me|de|hi|ri|ro|ic|ne|ea|ra|ce"

FEATURES = ["length", "distinct", "digits", "capitals", "switches", "pairs", "covered", "named", "denied", "assigned", "quoted", "made_up_path"]


def _features(findings: DataFrame) -> DataFrame:
    """Numbers that describe each finding: its own characters, the words around it and its path."""
    text, size = F.col("secret"), F.greatest(F.length("secret"), F.lit(1))
    lower, before = F.lower(text), F.lower(F.coalesce("before", F.lit("")))
    flag = lambda test: F.coalesce(test, F.lit(False)).cast("double")
    share = lambda pattern, of=text: F.regexp_count(of, F.lit(pattern)) / size
    values: dict[str, Column] = {
        "length": size.cast("double"), "distinct": F.size(F.array_distinct(F.split(lower, ""))) / F.least(size, F.lit(40)),
        "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "switches": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"),
        "pairs": share(f"(?={_PAIRS})", lower), "covered": 1 - F.length(F.regexp_replace(lower, "|".join(_WORDS), "")) / size,
        "named": flag(before.rlike(f"({_FOR})[^A-Za-z]*$")), "denied": flag(before.rlike(f"({_AGAINST})[^A-Za-z]*$")),
        "assigned": flag(before.rlike("[=:]\\s*[\"'`]?$")), "quoted": flag(before.rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")),
        "made_up_path": flag(F.lower("path").rlike(_PATH))}
    return findings.withColumns(values)


def example_findings(spark: SparkSession, n: int = 6_000) -> DataFrame:
    """Labelled findings (secret, before, after, path, label) made up by rule, half of them secrets.

    Secrets are random keys of usual shapes behind the names they are given in code and prose;
    the others are what such patterns also find: digests, ids, numbers, paths, identifiers.
    """
    draw = lambda salt, most: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(most)).cast("int")
    pick = lambda salt, values: F.element_at(F.array(*map(F.lit, values)), draw(salt, len(values)) + 1)
    code = F.sha2(F.concat(F.lit("finding"), F.col("id").cast("string")), 512)
    packed = F.base64(F.unhex(code))
    digits = F.regexp_replace(code, "[a-f]", "")
    word = lambda salt: pick(salt, _WORDS)
    keys = [F.substring(code, 1, 40), F.upper(F.substring(code, 1, 40)), F.substring(code, 1, 32), F.substring(packed, 1, 40),
            F.regexp_replace(F.substring(packed, 1, 36), "[+/=]", "x"), F.concat(F.lit("sk_live_"), F.substring(packed, 1, 24)), code,
            F.concat_ws(".", *[F.regexp_replace(F.substring(packed, i, n), "[+/=]", "_") for i, n in ((30, 20), (1, 60), (20, 43))]),
            F.regexp_replace(F.substring(packed, 1, 10), "[+/=]", "x"), F.concat(F.initcap(word("a")), F.substring(digits, 1, 4), F.lit("!")),
            F.substring(F.regexp_replace(packed, "[^A-Za-z]", ""), 1, 12), F.lower(F.substring(F.regexp_replace(packed, "[^A-Za-z]", ""), 1, 14))]
    # What code and prose have behind such a name when it is no secret.
    named = [word("a"), F.concat(word("a"), F.initcap(word("b"))), F.concat_ws("_", word("a"), word("b"))]
    others = [F.substring(code, 1, 40), F.substring(code, 1, 64), F.substring(digits, 1, 16), F.substring(digits, 1, 20),
              F.concat_ws("-", F.substring(code, 1, 8), F.substring(code, 9, 4), F.substring(code, 13, 4), F.substring(code, 17, 4), F.substring(code, 21, 12)),
              F.concat_ws("/", word("a"), word("b"), word("c"), F.substring(digits, 1, 3)),
              F.concat(word("a"), F.initcap(word("b")), F.initcap(word("c")), F.substring(digits, 1, 2)),
              F.concat_ws("_", word("a"), word("b"), word("c"), F.substring(digits, 1, 4)),
              F.concat_ws("-", word("a"), word("b"), F.lit("2024"), F.substring(digits, 1, 2))]
    choose = lambda salt, made: F.element_at(F.array(*made), draw(salt, len(made)) + 1)
    real = F.col("id") % 2 == 0
    plain = F.concat(word("d"), F.lit(" "), word("e"), F.lit(" "))
    told = F.concat(plain, pick("name", ["token", "secret", "password", "api_key", "access_key", "private key", "auth token", "Bearer", "TOKEN"]),
                    pick("sign", [" = \"", "=", ": ", " = '", ": \"", " "]))
    benign = F.when(draw("told", 2) == 0, plain).otherwise(F.concat(
        plain, pick("not", ["sha256", "md5", "commit", "checksum", "hash", "uuid", "version", "order", "card", "revision"]), pick("sign", [" = \"", "=", ": ", " "])))
    mentioned = ~real & (draw("mentioned", 4) == 0)
    before = F.when(real | mentioned, told).otherwise(benign)
    return spark.range(n).select(
        F.when(real, choose("key", keys)).when(mentioned, choose("named", named)).otherwise(choose("other", others)).alias("secret"), before.alias("before"),
        F.when(before.endswith("\""), F.lit("\"")).when(before.endswith("'"), F.lit("'")).otherwise(F.lit(" ")).alias("after"),
        pick("path", ["src/main", "lib/app", "web", "tests/unit", "docs"]).alias("path"), real.cast("double").alias("label"))


def train(findings: DataFrame, trees: int = 20, depth: int = 8) -> PipelineModel:
    """Random forest over labelled findings: secret, before, after, path, label (1: a secret)."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=1)]).fit(_features(findings))


def _pieces(docs: DataFrame, text_col: str, path_col: str | None) -> DataFrame:
    """Texts with a candidate, cut before each one: doc, row, n, piece and its candidate, if any."""
    path = F.col(path_col).cast("string") if path_col in docs.columns else F.lit(None).cast("string")
    # All pieces of a text leave the task that numbered it, so the number needs no fixed row order.
    found = docs.filter(F.col(text_col).rlike(_START)).select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("doc"), path.alias("path"),
        F.monotonically_increasing_id().alias("row"), F.split(text_col, _START).alias("pieces"))
    named = lambda n: F.coalesce(F.right(F.get("pieces", n - 1), F.lit(60)).rlike(f"{_NAME}$"), F.lit(False))
    pieces = found.select("doc", "path", "row", F.posexplode(F.transform(
        "pieces", lambda piece, n: F.struct(piece.alias("piece"), named(n).alias("named")))).alias("n", "at"))
    secret = F.when(F.col("at.named"), F.regexp_extract("at.piece", _NAMED_CANDIDATE, 0)).otherwise(F.regexp_extract("at.piece", _CANDIDATE, 0))
    return pieces.select("doc", "path", "row", "n", "at.piece", secret.alias("secret"))


def _judged(pieces: DataFrame, model: PipelineModel) -> DataFrame:
    """Add start, before, after and the forest's verdict to each piece."""
    order = Window.partitionBy("row").orderBy("n")
    size = F.char_length("secret")
    around = pieces.select(
        "*", F.lag("tail").over(order).alias("before"),
        F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    judged = model.transform(_features(around))
    chance = F.when(size > 0, vector_to_array("probability")[1]).otherwise(0.0)
    return judged.withColumn("probability_secret", chance)


def _without_framed(text_col: str) -> Column:
    """The text with framed private keys blanked out, so that all else keeps its place."""
    keys = F.regexp_extract_all(text_col, F.lit(f"({_FRAMED})"), F.lit(1))
    blank = F.zip_with(F.split(text_col, _FRAMED), keys, lambda text, key: F.concat(text, F.coalesce(F.repeat(F.lit(" "), F.char_length(key)), F.lit(""))))
    return F.when(F.col(text_col).rlike(_FRAMED), F.array_join(blank, "")).otherwise(F.col(text_col))


def _framed_keys(docs: DataFrame, text_col: str) -> DataFrame:
    """Framed private keys, in the columns of `find_secrets`. Their frame leaves nothing to judge."""
    found = docs.filter(F.col(text_col).rlike(_FRAMED)).select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("doc"), F.split(text_col, _FRAMED).alias("texts"),
        F.regexp_extract_all(text_col, F.lit(f"({_FRAMED})"), F.lit(1)).alias("keys"))
    length = lambda parts, n: F.aggregate(F.slice(parts, F.lit(1), n), F.lit(0), lambda total, x: total + F.char_length(x))
    return found.select("doc", "texts", "keys", F.posexplode("keys").alias("n", "secret")).select(
        "doc", (length("texts", F.col("n") + 1) + length("keys", F.col("n"))).cast("long").alias("start"), F.char_length("secret").alias("length"), "secret",
        F.right(F.get("texts", F.col("n")), F.lit(60)).alias("before"), F.lit(1.0).alias("probability"), F.lit(True).alias("is_secret"))


def find_secrets(docs: DataFrame, model: PipelineModel, text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """Every candidate in the whole texts, with the chance that it is a secret.

    Returns (doc, start, length, secret, before, probability, is_secret): doc holds the other
    columns of its row. A private key in its frame is one secret, and so is a web token of three
    dotted parts. Null texts and texts without a candidate give no row; repeated rows give
    repeated findings. A `path_col` that the table lacks counts as null.
    """
    pieces = _pieces(docs.withColumn(text_col, _without_framed(text_col)), text_col, path_col).select(
        "doc", "path", "row", "n", "secret", F.char_length("piece").alias("size"), F.right("piece", F.lit(60)).alias("tail"),
        F.expr("substring(piece, char_length(secret) + 1, 10)").alias("after"))
    return (_judged(pieces, model).filter("secret <> ''")
            .select("doc", "start", F.char_length("secret").alias("length"), "secret", F.coalesce("before", F.lit("")).alias("before"),
                    F.col("probability_secret").alias("probability"), (F.col("probability_secret") >= 0.5).alias("is_secret"))
            .unionByName(_framed_keys(docs, text_col)))


def redact_secrets(docs: DataFrame, model: PipelineModel, text_col: str = "text", path_col: str | None = "source",
                   mark: str = "[SECRET]") -> DataFrame:
    """Replace each secret by `mark`; all rows, all columns and the rest of every text stay."""
    docs = docs.withColumn(text_col, F.regexp_replace(text_col, _FRAMED, mark.replace("\\", "\\\\").replace("$", "\\$")))
    pieces = _pieces(docs, text_col, path_col).select(
        "*", F.char_length("piece").alias("size"), F.right("piece", F.lit(60)).alias("tail"),
        F.expr("substring(piece, char_length(secret) + 1, 10)").alias("after"))
    clean = F.when(F.col("probability_secret") >= 0.5, F.concat(F.lit(mark), F.expr("substring(piece, char_length(secret) + 1)"))).otherwise(F.col("piece"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", clean.alias("piece")))), lambda x: x["piece"]), "")
    changed = _judged(pieces, model).groupBy("row").agg(F.first("doc").alias("doc"), joined.alias("new_text"))
    untouched = docs.filter(~F.coalesce(F.col(text_col).rlike(_START), F.lit(False)))
    return untouched.unionByName(changed.select(*[
        F.col("new_text").alias(text_col) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in docs.columns]))
