"""Replace personal data and secrets in texts by keyed surrogates of the same kind.

The same person, address or number gets the same surrogate everywhere, different ones get
different surrogates, and a surrogate keeps its original's format: gender and script of a
name, punctuation of a phone number, check digit of a card number. All of it runs as
DataFrame expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextoffer.workspace import checkpoint_root

#: The session's setting that holds the secret. Runs with the same secret give the same surrogates.
KEY_SETTING = "spark.nextoffer.surrogateKey"

MALE_TITLES = "Mr|Herr|Monsieur|Señor|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Госпожа"
#: Given names by script and gender, and syllables that surnames are made of.
GIVEN_NAMES = {
    ("latin", "m"): "Adrian Bruno Carl David Emil Felix Gustav Hugo Ivan Jonas Leo Martin Noah Oscar Paul Ruben",
    ("latin", "f"): "Alma Bianca Clara Diana Elena Flora Greta Helena Irma Julia Lena Maria Nora Olga Paula Rosa",
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Семён Тимур Юрий",
    ("cyrillic", "f"): "Алла Вера Галина Дарья Елена Зоя Инна Кира Лидия Мария Нина Ольга Полина Раиса София Юлия",
}
SYLLABLES = {
    "latin": "ba be do da fe ga go ha ka ke la le lo ma me mo na ne no pa ra re ro sa se so ta te to va ve wa",
    "cyrillic": "ба бе во га го да де до за зо ка ко ла ле ло ма ме мо на не но па по ра ре ро са со та те то ва",
}

_PERSON = rf"(?:{MALE_TITLES}|{FEMALE_TITLES})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_ADDRESS = rf"(?:{_OCTET}\.){{3}}{_OCTET}"
_CARD = r"\d{4}(?:[ -]?\d{4}){3}"
#: A space within a phone number: no address or card number follows it, and the number isn't
#: complete before it, which it is with 11 digits or more of which the last three are together.
_GAP = rf" (?<!{r'\d[ .()-]{0,2}' * 8}\d{{3}} )(?!{_ADDRESS}(?!\d)|{_CARD}(?![ -]?\d))"
#: Everything that is replaced. It begins at the start of a word, so most positions fail at once.
ENTITY = (
    r"(?<![\p{L}\p{N}._+-])(?:"
    r"[\p{L}\p{N}][\p{L}\p{N}._+-]*+@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}"
    rf"|\+\d{{1,3}}[ .-]?(?:\(\d{{2,4}}\)|\d{{2,4}})(?:(?:{_GAP}|[.-]?)\d{{2,4}}){{2,3}}"
    r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}"
    rf"|{_ADDRESS}|{_CARD}"
    r"|[0-9A-Fa-f]{32,64}|AKIA[0-9A-Z]{16}"
    r"|(?<=(?i:password|passwd|secret|api_key|token) ?[=:] ?[\"']?)[\p{L}\p{N}_-]{8,}"
    rf"|{_PERSON}"
    r")(?![\p{L}\p{N}])"
)

#: A name without a title ends with its word, and isn't the beginning of an e-mail address.
_NAME_END = r")(?![\p{L}\p{N}]|[\p{L}\p{N}._+-]*+@)"


def _kind(found: Column) -> Column:
    return (
        F.when(found.contains("@"), "email")
        .when(found.rlike(rf"^(?:{MALE_TITLES})\.? "), "m")
        .when(found.rlike(rf"^(?:{FEMALE_TITLES})\.? "), "f")
        .when(found.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "address")
        .when(found.rlike(r"^(?:\+|\()|^\d{3}-\d{3}-\d{4}$"), "phone")
        .when(found.rlike(r"^\d{4}(?:[ -]?\d{4}){3}$"), "card")
        .otherwise("secret")
    )


def _identity(kind: Column, found: Column) -> Column:
    """What stays equal however the same thing is written."""
    return (
        F.when(kind.isin("phone", "card"), F.regexp_replace(found, r"\D", ""))
        .when(kind.isin("m", "f"), F.lower(F.substring_index(F.regexp_replace(found, r"^\S+ ", "\u0001"), "\u0001", -1)))
        .otherwise(F.lower(found))
    )


def _number(digest: Column, i: Column | int, below: Column | int) -> Column:
    """The i-th number that a hex digest yields, from 0 to below - 1."""
    at = (F.lit(i) % 30).cast("int") * 2 + 1
    return F.conv(F.substr(digest, at, F.lit(4)), 16, 10).cast("int") % below


def _masked(value: Column, digest: Column, letters: Column | int) -> Column:
    """Digits become digits and letters letters; all else stays."""
    def swap(c: Column, i: Column) -> Column:
        return (
            F.when(c.rlike(r"^\p{Nd}$"), _number(digest, i, 10).cast("string"))
            .when(c.rlike(r"^\p{L}$"), F.char(97 + _number(digest, i, letters)))
            .otherwise(c)
        )
    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _checked(digits: Column) -> Column:
    """A card number whose last digit makes its checksum right."""
    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)
    total = F.aggregate(F.sequence(F.lit(1), F.lit(15)), F.lit(0), add)
    return F.concat(F.substring(digits, 1, 15), ((10 - total % 10) % 10).cast("string"))


def _name(kind: Column, identity: Column, digest: Column, attempt: int) -> Column:
    def pick(words: str, i: Column | int) -> Column:
        words = F.array(*map(F.lit, words.split()))
        return F.element_at(words, _number(digest, i, F.size(words)) + 1)

    def build(script: str) -> Column:
        given = F.when(kind == "m", pick(GIVEN_NAMES[script, "m"], 0)).otherwise(pick(GIVEN_NAMES[script, "f"], 0))
        surname = F.initcap(F.concat(*(pick(SYLLABLES[script], i) for i in range(1, 4 + attempt // 2))))
        return F.when(identity.contains(" "), F.concat_ws(" ", given, surname)).otherwise(surname)

    return F.when(identity.rlike(r"\p{IsCyrillic}"), build("cyrillic")).otherwise(build("latin"))


def _candidate(key: str, attempt: int) -> Column:
    kind, identity = F.col("kind"), F.col("identity")
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, identity, F.lit(attempt)), 256)
    dot = F.length(identity) - F.length(F.substring_index(identity, ".", -1))
    letters = F.when(identity.rlike("^[0-9a-f]+$"), 6).otherwise(26)
    kept = F.when(identity.startswith("akia"), 4).otherwise(0)
    return (
        F.when(kind == "email", F.concat(_masked(F.substr(identity, F.lit(1), dot), digest, 26), F.substring_index(identity, ".", -1)))
        .when(kind == "phone", F.concat(F.substring(identity, 1, 1), _masked(F.substr(identity, F.lit(2)), digest, 26)))
        .when(kind == "card", _checked(F.concat(F.substring(identity, 1, 1), _masked(F.substr(identity, F.lit(2)), digest, 26))))
        .when(kind == "address", F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_number(digest, 2 * i, 254) + 1).cast("string")), "."))
        .when(kind.isin("m", "f"), _name(kind, identity, digest, attempt))
        .otherwise(F.concat(F.substr(identity, F.lit(1), kept), _masked(F.substr(identity, kept + 1), digest, letters)))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct kind and identity.

    A surrogate that another entity has, or that is itself an entity of the texts, is drawn
    anew. An entity's first draw depends on the key alone, so it stays the same between runs
    unless it collides. Every round settles all but the few that collided.
    """
    checkpoint_root(entities.sparkSession)
    known = entities.select("kind", "identity").distinct().checkpoint()
    done, left, attempt = None, known, 0
    while True:
        drawn = left.withColumn("surrogate", _candidate(key, attempt))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity"))
        taken = known.select("kind", F.col("identity").alias("taken"))
        if done is not None:
            taken = taken.union(done.select("kind", F.lower("surrogate")))
        free = first.join(taken, (first["kind"] == taken["kind"]) & (F.lower("surrogate") == F.col("taken")), "left_anti")
        free = free.select("kind", "identity", "surrogate")
        done = (free if done is None else done.union(free)).checkpoint()
        left = known.join(done, ["kind", "identity"], "left_anti").checkpoint()
        if left.isEmpty():
            return done
        attempt += 1


def _written(found: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the format of what it replaces."""
    def put(state: Column, c: Column) -> Column:
        digit = c.rlike(r"^\d$")
        return F.struct(
            F.concat(state["text"], F.when(digit, F.substr(surrogate, state["i"], F.lit(1))).otherwise(c)).alias("text"),
            (state["i"] + digit.cast("int")).alias("i"),
        )
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("i"))
    return (
        F.when(kind.isin("phone", "card"), F.aggregate(F.split(found, ""), start, put, lambda s: s["text"]))
        .when(found == F.upper(found), F.upper(surrogate)).otherwise(surrogate)
    )


def _mentions(people: DataFrame) -> DataFrame:
    """All ways in which each document may name its people, and what takes their place.

    Takes doc_id, found (a name after its title), kind, pos and surrogate. A full name may
    also stand without its title, and its surname with or without one; of a name that several
    people share, surnames of full names go first, then names known only alone, then given
    names, and of equals the one found first.
    """
    title, name, new = F.regexp_extract("found", r"^\S+ ", 0), F.regexp_replace("found", r"^\S+ ", ""), F.col("surrogate")

    def way(rank: int, title: Column, part: int | None = None) -> Column:
        old_part, new_part = (x if part is None else F.element_at(F.split(x, " "), part) for x in (name, new))
        return F.struct(title.alias("title"), old_part.alias("name"), F.struct(F.lit(rank).alias("rank"), "pos", new_part.alias("new")).alias("best"))

    bare = F.lit("")
    ways = F.when(name.contains(" "), F.array(way(0, title), way(0, bare), way(1, bare, -1), way(3, bare, 1))).otherwise(
        F.array(way(2, title), way(2, bare)))
    return (
        people.select("doc_id", "kind", F.explode(ways).alias("way")).groupBy("doc_id", "kind", "way.name")
        .agg(F.min("way.best").alias("best"), F.collect_set("way.title").alias("titles"))
        .select("doc_id", "name", "best", F.explode("titles").alias("title"))
        .select("doc_id", F.concat("title", "name").alias("found"), (F.col("title") == "").alias("bare"),
                F.col("best").withField("new", F.concat("title", "best.new")).alias("best"))
    )


def session_key(spark: SparkSession) -> str:
    """The secret in the session's settings; without one, a random secret for this session only."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def replace_personal_data(docs: DataFrame, key: str | None = None, count: str = "n_replaced") -> DataFrame:
    """All documents with their columns, personal data in `text` replaced, and their `count`.

    Finds e-mail and IP addresses, phone and card numbers, keys and passwords, and names after
    a title. `key` is the secret that surrogates depend on, by default that of the session. Names count as the same person if
    gender and full name agree. Where a document names someone again without the title, or by
    surname or given name alone, that part of the same surrogate is put in, also where the
    name is an ordinary word; different people's surrogates may share a part. Texts without any, null and empty ones
    stay as they are with a count of 0; rows that repeat a doc_id are each replaced; a column
    named like `count` is overwritten. Only texts that hold something to replace are shuffled.
    """
    docs = docs.drop(count)
    has_any = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    matches = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    found = (
        docs.where(has_any).select("doc_id", F.posexplode(F.array_distinct(matches)).alias("pos", "found"))
        .groupBy("doc_id", "found").agg(F.min("pos").alias("pos"))
        .withColumn("kind", _kind(F.col("found"))).withColumn("identity", _identity(F.col("kind"), F.col("found")))
    )
    checkpoint_root(docs.sparkSession)
    found = found.checkpoint()
    known = found.join(assign_surrogates(found, key or session_key(docs.sparkSession)), ["kind", "identity"])
    is_name = F.col("kind").isin("m", "f")
    written = _written(F.col("found"), F.col("kind"), F.col("surrogate"))
    others = known.where(~is_name).select(
        "doc_id", "found", F.lit(False).alias("bare"), F.struct(F.lit(-1).alias("rank"), "pos", written.alias("new")).alias("best"))
    per_doc = (
        others.union(_mentions(known.where(is_name)))
        .groupBy("doc_id", "found").agg(F.min("best")["new"].alias("new"), F.max("bare").alias("bare"))
        .groupBy(F.col("doc_id").alias("_doc_id"))
        .agg(F.map_from_entries(F.collect_list(F.struct("found", "new"))).alias("_new"),
             F.collect_list(F.when(F.col("bare"), F.col("found"))).alias("_names"))
    )
    # In descending order a full name comes before the given name that it begins with.
    names = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?=\p{Lu})(?:"), F.array_join(F.sort_array("_names", asc=False), "|"), F.lit(_NAME_END))
    pattern = F.when(F.size("_names") > 0, names).otherwise(ENTITY)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    pieces = F.zip_with(
        F.split("text", pattern, -1), F.transform(matches, lambda m: F.coalesce(F.element_at("_new", m), m)),
        lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))),
    )
    columns = [F.array_join(pieces, "").alias("text") if c == "text" else F.col(c) for c in docs.columns]
    changed = docs.where(has_any).join(per_doc, F.col("doc_id").eqNullSafe(F.col("_doc_id"))).select(*columns, F.size(matches).alias(count))
    return docs.where(~has_any).select("*", F.lit(0).alias(count)).union(changed)
