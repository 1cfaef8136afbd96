"""Replace personal data by made-up data of the same kind.

E-mail addresses, phone numbers (international and national), card and account numbers, network
addresses, access keys and names after a title are found by patterns. A name found once in a
document is replaced wherever its words stand there, also without the title. Each distinct value gets one surrogate from a keyed
hash, so it reads the same in every document (coreference) and can't be guessed without the
key. Surrogates keep type, format, script and gender: digits stay digits, a card keeps its
check sum, a phone number its country, an address its top-level domain. Two values never get
the same surrogate, and none is a value that really occurs: clashes are drawn again.

Null texts stay null. Documents without personal data stay as they are. Repeated rows are
treated alike. An empty table gives an empty result. Only doc_id and text are read.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.session import work_folder

KEY_SETTING = "spark.scenelake.surrogateKey"

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
MALE = "Mr|Herr|Monsieur|Señor|Sr|Господин"
_NAME = r"\p{Lu}\p{Ll}{1,30}"
_TITLED = rf"((?:{FEMALE}|{MALE})\.?\x20)({_NAME})(?:\x20({_NAME}))?"
_LOCAL = r"[\w.%+\-À-ɏЀ-ӿ]"

# Shapes of phone numbers without a country code. Digits in other groupings are left alone, as
# they may be dates, amounts or ids.
_LINE = r"(?:\d{3}[ .-]?\d{4}|\d{3}[ .-]\d{2}[ .-]\d{2}|\d{4,5}[ .-]\d{4})"
_AFTER_ZERO = r"(?:\d{5,8}(?:-\d{1,4})?|\d{3,4}[ .-]?\d{3,4}|\d{2,3}(?:[ .-]\d{2,3}){2,3})"
_NO_DATE = r"(?!\d\d[./-]\d\d[./-]\d\d(?![./-]?\d))"
NATIONAL = r"(?=[(\d])(?<!\d[.,:/-])(?:" + "|".join([
    rf"(?:[18][ .-]?)?\([2-9]\d{{1,2}}\)[ .-]?{_LINE}",
    r"(?:[18][ .-])?[2-9]\d{2}(?:-\d{3}-|\.\d{3}\.|\x20\d{3}[ -])(?:\d{4}|\d{2}[ -]\d{2})",
    rf"(?=\(?0(?:[ ./()-]{{0,3}}\d){{8}}){_NO_DATE}(?:\(0[1-9]\d{{0,3}}\)\x20?|0[1-9]\d{{0,3}}(?:\x20?[/-]\x20?|[ .])){_AFTER_ZERO}",
    r"0[1-9]\d{8,9}",
    r"(?=\d{10})(?<=(?:[Pp]hone|[Tt]el|[Ff]ax|[Mm]obile|[Tt]elefon|[Tt]éléphone|[Tt]eléfono|[Тт]ел|[Тт]елефон)[.:]{0,2}\x20)\d{10,11}",
]) + r")(?![0-9A-Za-z]|[.,:/-]\d)"

# Most positions of a text fail the first check of each of the three parts.
PERSONAL = "|".join([
    r"(?<![0-9A-Za-z])(?:" + "|".join([
        rf"(?<!\p{{L}}){_TITLED}",
        r"(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
        r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?![0-9A-Za-z])",
        r"\d(?:[ -]?\d){12,18}(?![0-9A-Za-z])",
        r"\d{3}-\d{2}-\d{4}(?![0-9A-Za-z])",
        NATIONAL,
    ]) + ")",
    rf"(?<!{_LOCAL}){_LOCAL}++@[\w-]+(?:\.[\w-]+)+",
    r"\+\d{1,3}[ .-]?(?:\(0\)\x20?)?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){1,4}(?!\d)",
])

# Between a word and what stands around it.
WORD_EDGE = r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})"

LATIN = "ba de fi go lu ma ne pi ro su ta ve wi jo ka li".split()
CYRILLIC = "ба де фи го лу ма не пи ро су та ве ви зо ка ли".split()


def entities(docs: DataFrame) -> DataFrame:
    """The personal data of texts: doc_id, text_hash, place (of the match in its text), part
    (given and family name are parts of one match), head (what stays before it), kind, value."""
    found = docs.select("doc_id", "text_hash", F.posexplode(F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))).alias("place", "found"))
    title, first, second = (F.regexp_extract("found", f"^{_TITLED}$", k) for k in (1, 2, 3))
    part = lambda k, head, kind, value: F.struct(F.lit(k).alias("part"), head.alias("head"), kind.alias("kind"), value.alias("value"))
    kind = (
        F.when(F.col("found").contains("@"), "mail").when(F.col("found").rlike("^[0-9A-Fa-f]{32,64}$"), "key")
        .when(F.col("found").rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "address").when(F.col("found").startswith("+"), "phone")
        .when(F.col("found").rlike(r"^\d([ -]?\d){12,18}$"), "card")
        .when(F.col("found").rlike(r"^[A-Z]|^\d{3}-\d{2}-\d{4}$"), "number").otherwise("phone")
    )
    gender = F.when(title.rlike(rf"^(?:{FEMALE})[. ]"), "female").otherwise("male")
    parts = (
        F.when(title == "", F.array(part(0, F.lit(""), kind, F.col("found"))))
        .when(second == "", F.array(part(0, title, F.lit("family"), first)))
        .otherwise(F.array(part(0, title, gender, first), part(1, F.lit(" "), F.lit("family"), second)))
    )
    return found.select("doc_id", "text_hash", "place", F.explode(parts).alias("e")).select("doc_id", "text_hash", "place", "e.*")


def _checksum(digits: Column) -> Column:
    """The Luhn sum of a string of digits."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b)


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """A made-up value for a real one; another attempt gives another value."""
    code = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 512)
    digits = F.translate(code, "abcdef", "135792")
    letters = F.translate(code, "0123456789abcdef", "bcdfghaeiouklmnr")
    cyrillic = F.translate(code, "0123456789abcdef", "бвгджзаеиоуклмнр")
    at = lambda s, i: F.substring(s, i % 128 + 1, F.lit(1))

    kept_head = F.when(kind == "phone", F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])|^\+\d|^(?:[18][ .-]?(?=\(|\d{3}[ .-]))?\(?\d", 0))).when(kind == "card", 1).otherwise(0)
    kept_tail = F.when(kind == "mail", F.length(F.regexp_extract(value, r"\.[^.]+$", 0))).otherwise(0)
    drawn = F.array_join(
        F.transform(
            F.split(value, "(?!^)(?!$)"),
            lambda c, i: F.when((i < kept_head) | (i >= F.length(value) - kept_tail), c)
            .when(c.rlike("[0-9]"), at(digits, i)).when(c.rlike(r"\p{IsCyrillic}"), at(cyrillic, i))
            .when(c.rlike(r"\p{Ll}"), at(letters, i)).when(c.rlike(r"\p{Lu}"), F.upper(at(letters, i))).otherwise(c),
        ),
        "",
    )
    # few addresses are as short as a@b.co, and some have nothing to replace: they grow
    free = F.regexp_replace(value, r"\.[^.]+$", "").rlike(r"[\p{L}0-9]")
    longer = F.substring(letters, F.lit(65), F.when(free, F.floor(attempt / 4)).otherwise(attempt + 1).cast("int"))
    drawn = F.when(kind == "mail", F.concat(longer, drawn)).otherwise(drawn)
    plain = lambda s: F.regexp_replace(s, "[^0-9]", "")
    card = F.transform(F.array(drawn), lambda x: F.concat(
        F.substring(x, F.lit(1), F.length(x) - 1),
        F.pmod(_checksum(plain(value)) - _checksum(F.concat(plain(F.substring(x, F.lit(1), F.length(x) - 1)), F.lit("0"))), F.lit(10)).cast("string"),
    ))[0]
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substring(code, 2 * i + 1, F.lit(2)), 16, 10)), ".")
    key_like = F.substring(code, F.lit(1), F.length(value))

    def name(syllables: list[str], endings: dict[str, str]) -> Column:
        pool = F.array(*map(F.lit, syllables))
        # every fourth attempt allows a longer name, so there are always enough
        parts = F.transform(F.sequence(F.lit(0), 2 + F.floor(attempt / 4).cast("int")), lambda i: F.element_at(pool, F.conv(at(code, i), 16, 10).cast("int") + 1))
        ending = F.when(kind == "female", endings["female"]).when(kind == "male", endings["male"]).otherwise(endings["family"])
        return F.initcap(F.concat(F.array_join(parts, ""), ending))

    return (
        F.when(kind.isin("female", "male", "family"), F.when(value.rlike(r"\p{IsCyrillic}"), name(CYRILLIC, {"female": "на", "male": "н", "family": "ко"}))
               .otherwise(name(LATIN, {"female": "na", "male": "n", "family": "ler"})))
        .when(kind == "card", card).when(kind == "address", address)
        .when(kind == "key", F.when(value.rlike("[A-F]"), F.upper(key_like)).otherwise(key_like))
        .otherwise(drawn)
    )


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """One row per kind and value with its surrogate, all different and none a real value.

    Of values that draw the same surrogate one keeps it; the others draw again."""
    spark = values.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        folder = work_folder(spark, "surrogates")
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    draw = lambda df: df.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key))
    state = stored(draw(values.select("kind", "value").distinct().withColumn("attempt", F.lit(0))))
    while True:
        real = state.select(F.col("value").alias("surrogate")).distinct().withColumn("real", F.lit(True))
        winners = state.groupBy("surrogate").agg(F.max(F.struct("attempt", "kind", "value")).alias("winner"))
        judged = state.join(winners, "surrogate").join(real, "surrogate", "left").withColumn(
            "clash", F.col("real").isNotNull() | (F.struct("attempt", "kind", "value") != F.col("winner"))
        )
        if judged.where("clash").isEmpty():
            return state.select("kind", "value", "surrogate")
        state = stored(draw(judged.select("kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))))


def _mention(word: Column, names: Column) -> Column:
    """The surrogate of a word that is one of the document's found names, else null."""
    capitals = (F.length(word) > 1) & (word == F.upper(word))
    known = lambda w: F.get(names["surrogate"], (F.array_position(names["value"], w) - 1).cast("int"))
    return F.when(word.rlike(r"^\p{Lu}"), F.coalesce(known(word), F.when(capitals, F.upper(known(F.initcap(word))))))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """One row per document: doc_id, text with surrogates, n_entities (matches of the patterns,
    and words elsewhere that repeat a found name)."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    folder = work_folder(spark, "entities")
    found = entities(docs)
    found.write.parquet(folder)
    found = spark.read.schema(found.schema).parquet(folder).distinct()  # repeated rows have theirs once
    listed = lambda order, *fields: F.sort_array(F.collect_list(F.struct(order, *fields)))
    name = F.when(F.col("kind").isin("female", "male", "family"), F.struct("value", "surrogate"))
    new = (
        found.join(distinct_surrogates(found, key), ["kind", "value"])
        .select("doc_id", "text_hash", "place", "part", F.concat("head", "surrogate").alias("new"), name.alias("name"))
        .groupBy("doc_id", "text_hash", "place").agg(listed("part", "new", "name").alias("parts"))
        .select("doc_id", "text_hash", "place", F.array_join("parts.new", "").alias("new"), F.array_compact("parts.name").alias("names"))
        .groupBy(F.col("doc_id").alias("owner"), F.col("text_hash").alias("owner_hash")).agg(listed("place", "new", "names").alias("all"))
        .select("owner", "owner_hash", F.col("all.new").alias("new"), F.array_distinct(F.flatten("all.names")).alias("names"))
    )
    between, names = F.split("text", PERSONAL, -1), F.col("names")
    named = F.size(names) > 0
    renamed = lambda own: F.array_join(F.transform(F.split(own, WORD_EDGE, -1), lambda w: F.coalesce(_mention(w, names), w)), "")
    text = F.array_join(F.transform(between, lambda own, i: F.concat(F.when(named, renamed(own)).otherwise(own), F.coalesce(F.get("new", i), F.lit("")))), "")
    mentions = F.aggregate(between, F.lit(0), lambda n, own: n + F.size(F.filter(F.split(own, WORD_EDGE, -1), lambda w: _mention(w, names).isNotNull())))
    return docs.join(new, F.col("doc_id").eqNullSafe(F.col("owner")) & (F.col("text_hash") == F.col("owner_hash")), "left").select(
        "doc_id", F.when(F.col("new").isNotNull(), text).otherwise(F.col("text")).alias("text"),
        (F.coalesce(F.size("new"), F.lit(0)) + F.when(named, mentions).otherwise(0)).cast("long").alias("n_entities"),
    )


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the folder with surrogates for all personal data.

    The key is the session's spark.scenelake.surrogateKey. Without one, a new key is drawn, and
    the next run gives other surrogates."""
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return with_surrogates(spark.read.parquet(f"{folder}/documents.parquet"), key)
