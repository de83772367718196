"""Personal data replaced by surrogates of the same type and format, alike wherever the same value occurs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.common import cut, text_or_empty

#: Titles before a name, by the gender they tell and the script they are written in.
TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Mlle", "Sra", "Srta", "Госпожа"),
    "m": ("Mr", "Herr", "Sr", "Господин"),
}
_NAMED = "|".join(t for titles in TITLES.values() for t in titles)
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
PHONE = r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\p{L}\p{N}+(])\(\d{3}\) \d{3}-\d{4}(?!\d)|(?<![\d.-])\d{3}-\d{2,3}-\d{4}(?![\d-])"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
#: A first or last name, without the ending of a possessive.
_PART = r"\p{Lu}(?:\p{L}|['-](?!s(?!\p{L}))(?=\p{L}))+"
NAME = rf"(?<!\p{{L}})(?:{_NAMED})\.? {_PART}(?: {_PART})?"
#: 13 to 19 digits, in one run or in the groups that are printed on cards; the check digit tells whether it is one.
CARD = r"(?<![\p{L}\p{N}+]|\d[.,])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,4}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\p{L}\p{N}]|[.,]\d)"
#: What is replaced in every text; _entities adds the names.
ENTITY = f"{EMAIL}|{PHONE}|{ADDRESS}|{CARD}"


def _title(value: Column) -> Column:
    return F.regexp_extract(value, rf"^({_NAMED})\.? ", 1)


def _name_parts(titled: Column) -> Column:
    """The first and last names in titled names, each once, and a name before its own beginning."""
    parts = F.flatten(F.transform(titled, lambda v: F.split(F.regexp_replace(v, r"^\p{L}+\.? ", ""), " ")))
    return F.sort_array(F.array_distinct(parts), asc=False)


def _titled(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(NAME), F.lit(0))


def _entities(text: Column) -> Column:
    """The pattern of a text's entities; names that follow a title once are entities in the whole text."""
    parts = _name_parts(_titled(text))
    names = F.concat(F.lit(rf"{ENTITY}|(?<!\p{{L}})(?:(?:{_NAMED})\.? )?(?:"), F.array_join(parts, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(parts) > 0, names).otherwise(F.lit(ENTITY))


def _check_sum(digits: str) -> str:
    """SQL: the Luhn sum modulo 10, which is 0 for card numbers."""
    return f"""aggregate(transform(filter(split(reverse({digits}), ''), c -> c != ''), (c, i) -> cast(c as int) * (1 + i % 2)),
        0L, (s, x) -> s + x div 10 + x % 10) % 10"""


def _card(value: Column) -> Column:
    """The digits of a card number, else null; a short group after 16 digits may be another number."""
    def checked(digits: Column) -> Column:
        return F.when(F.length(digits) > 0, F.when(F.call_function("luhn_check", digits), digits))

    whole = F.when(value.rlike(r"^\d(?:[ -]?\d){12,18}$"), F.regexp_replace(value, r"\D", ""))
    return F.coalesce(checked(whole), checked(F.regexp_replace(F.regexp_extract(value, r"^(\d{4}(?:[ -]\d{4}){3})[ -]\d{1,3}$", 1), r"\D", "")))


def _kind(value: Column, women: Column) -> Column:
    """The type of an entity; null for digits that are no card number. women: names that follow a woman's title."""
    title = _title(value)
    return (F.when(_card(value).isNotNull(), "card").when(value.rlike(r"^\d(?:[ -]?\d){12,18}$"), None).when(value.contains("@"), "email").when(value.rlike(rf"^{ADDRESS}$"), "address").when(value.rlike(r"^[+(\d]"), "phone")
            .when(title.isin(*TITLES["f"]) | (title == "") & F.array_contains(women, value), "name_f").otherwise("name_m"))


def _identity(kind: Column, value: Column) -> Column:
    """What all ways of writing one value have in common."""
    return (F.when(kind == "card", _card(value)).when(kind == "phone", F.regexp_replace(value, r"\D", "")).when(kind.startswith("name"), F.regexp_replace(value, r"^\p{L}+\.? ", ""))
            .otherwise(F.lower(value)))


def _draw(stream: str, index: str, below: int) -> str:
    """SQL: a number under `below` from the hex digits of a keyed digest."""
    return f"cast(pmod(conv(substring({stream}, pmod(({index}) * 4, 252) + 1, 4), 16, 10), {below}) as int)"


def _spelled(value: str, stream: str) -> str:
    """SQL: the value with every letter and digit drawn anew, in its own case and script."""
    def pick(letters: str) -> str:
        return f"substring('{letters}', {_draw(stream, 'i', len(letters))} + 1, 1)"

    return f"""array_join(transform(filter(split({value}, ''), c -> c != ''), (c, i) -> case
        when c rlike '[0-9]' then {pick('0123456789')}
        when c rlike '[\\\\p{{IsCyrillic}}&&\\\\p{{Lu}}]' then {pick('АВГДЕКЛМНОПРСТ')}
        when c rlike '\\\\p{{IsCyrillic}}' then {pick('абвгдеиклмнопрст')}
        when c rlike '\\\\p{{Lu}}' then {pick('ABCDEFGHJKLMNPRSTVWZ')}
        when c rlike '\\\\p{{L}}' then {pick('abcdefghijklmnoprstuvwz')}
        else c end), '')"""


def _surrogates(entities: DataFrame, key: str) -> DataFrame:
    """entities (kind, identity, attempt) with their surrogate identity."""
    seeds = [F.sha2(F.concat_ws("\n", F.lit(key), F.lit(str(k)), F.substring_index("kind", "_", 1), "identity", F.col("attempt").cast("string")), 256) for k in range(4)]
    rows = entities.withColumn("s", F.concat(*seeds))
    octets = ", ".join(f"cast({_draw('s', str(k), 254)} + 1 as string)" for k in range(1, 4))
    ending = "case when identity rlike '\\\\p{IsCyrillic}' then if(kind = 'name_f', 'а', 'ов') else if(kind = 'name_f', 'a', 'o') end"
    # the first digit tells the kind of card
    card = f"concat(left(identity, 1), {_spelled('substring(identity, 2, length(identity) - 2)', 's')})"
    rows = rows.withColumn("card", F.expr(f"case when kind = 'card' then {card} end"))
    return rows.withColumn("surrogate", F.expr(f"""case kind
        when 'card' then concat(card, cast((10 - {_check_sum("concat(card, '0')")}) % 10 as string))
        when 'email' then concat({_spelled("substring_index(identity, '@', 1)", 's')}, '@', {_spelled("substring_index(substring_index(identity, '@', -1), '.', 1)", "reverse(s)")}, '.example.org')
        when 'address' then concat_ws('.', cast(240 + {_draw('s', '0', 15)} as string), {octets})
        when 'phone' then {_spelled('identity', 's')}
        else concat({_spelled('identity', 's')}, {ending}) end""")).drop("s", "card")


def surrogate_table(mentions: DataFrame, key: str) -> DataFrame:
    """One surrogate per distinct value of mentions (kind, identity): kind, identity, surrogate.

    No two values share a surrogate and none gets a value that occurs in the texts:
    whatever collides draws again, until nothing does.
    """
    table = cut(_surrogates(mentions.select("kind", "identity").distinct().withColumn("attempt", F.lit(0)), key))
    while True:
        first = table.groupBy("kind", "surrogate").agg(F.min("identity").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        shared = table.join(first, ["kind", "surrogate"]).where("identity != first").select("kind", "identity")
        real = table.join(table.select("kind", F.col("identity").alias("surrogate")), ["kind", "surrogate"], "left_semi").select("kind", "identity")
        again = cut(shared.unionByName(real).distinct().withColumn("again", F.lit(1)))
        if again.isEmpty():
            return table.select("kind", "identity", "surrogate")
        table = cut(_surrogates(table.join(again, ["kind", "identity"], "left").select(
            "kind", "identity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")), key))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Whole texts with e-mail and network addresses, phone and card numbers and titled names replaced.

    `key` is a secret: the same key gives the same surrogates again, and without it
    they can't be traced back. Phone and card numbers keep their punctuation, so one
    number written in two ways stays one number; card numbers keep their first digit and
    have a valid check digit; names keep their title and script, and end
    as the title's gender does. First and last names that follow a title are replaced in
    the whole text, each by a surrogate of its own, so short and full forms agree. E-mail surrogates lie in example.org and
    network addresses in the reserved range from 240 on, which nobody owns.

    Returns doc_id, text and n_replaced, which counts first and last names each; a null text becomes an empty one, and text
    outside the entities stays as it is.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    rows = rows.withColumn("row_key", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    women = _name_parts(F.filter(_titled(F.col("text")), lambda v: _title(v).isin(*TITLES["f"])))
    values = F.regexp_extract_all("text", _entities(F.col("text")), F.lit(0))
    found = rows.select("row_key", women.alias("women"), F.explode(F.array_distinct(values)).alias("value"))
    found = found.withColumn("kind", _kind(F.col("value"), F.col("women"))).drop("women")
    found = cut(found.withColumn("identity", _identity(F.col("kind"), F.col("value"))).where("kind is not null"))
    table = cut(surrogate_table(found, key))
    number = F.expr("""aggregate(filter(split(value, ''), c -> c != ''), struct('' as made, 1 as at), (s, c) -> if(c rlike '[0-9]' and s.at <= length(surrogate),
        struct(concat(s.made, substring(surrogate, s.at, 1)) as made, s.at + 1 as at), struct(concat(s.made, c) as made, s.at as at)), s -> s.made)""")
    made = (F.when(F.col("kind").isin("phone", "card"), number)
            .when(F.col("kind").startswith("name"), F.concat(F.regexp_extract("value", r"^\p{L}+\.? ", 0), "surrogate")).otherwise(F.col("surrogate")))
    maps = found.join(table, ["kind", "identity"]).groupBy("row_key", "value").agg(F.min(made).alias("made")).groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "made"))).alias("made"))
    out = rows.join(maps, "row_key", "left")
    pieces = F.split("text", _entities(F.col("text")))
    out = out.select("doc_id", "text", "made", F.when(F.col("made").isNotNull(), pieces).alias("pieces"), F.when(F.col("made").isNotNull(), values).alias("found"))
    text = F.array_join(F.zip_with("pieces", F.transform("found", lambda v: F.coalesce(F.try_element_at("made", v), v)), lambda p, v: F.concat(p, F.coalesce(v, F.lit("")))), "")
    replaced = F.size(F.filter("found", lambda v: F.map_contains_key("made", v)))
    return out.select("doc_id", F.coalesce(text, "text").alias("text"), F.when(F.col("made").isNotNull(), replaced).otherwise(0).alias("n_replaced"))
