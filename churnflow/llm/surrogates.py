"""Personal data replaced by keyed surrogates: the same person or number gets the same replacement everywhere."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.plans.storage import materialize

#: Titles before names, by the gender they tell.
TITLES = {
    "woman": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Dra|Г-жа",
    "man": "Mr|Herr|Monsieur|Señor|Sr|Г-н",
    "person": "Dr|Prof|Doctor|Professor",
}
#: A name's word, with hyphens and apostrophes: Anna-Maria, O'Brien.
WORD = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]+(?:[-'’]\p{Lu}[\p{L}\p{M}]+)*"
#: What stands between a name's words and stays as it is.
BETWEEN = r"(?:(?:\p{Lu}\.|van|von|der|den|de|la|di|da|du|del|dos|le|zu) )*"
NAME = f"{BETWEEN}{WORD}(?: {BETWEEN}{WORD}){{0,3}}"
#: Numbers that tell nothing of a person: dates, counts with thousands set apart, lists of years.
DATE = r"(?:\d{4}[-./][01]?\d[-./][0-3]?\d|[0-3]?\d[-./][0-3]?\d[-./](?:\d\d){1,2})"
COUNT = r"(?:[1-9]\d?(?:[ .]\d{3})+|[1-9]\d\d(?:[ .]\d{3})*[ .]000|(?:19|20)\d\d(?:[ -](?:19|20)\d\d)+)"
#: Phone, card and account numbers: with a country code, an area code, at least ten digits, or at least three groups.
NUMBERS = [
    r"\+\d{1,3}(?:[ .-]?\(\d{1,5}\))?(?:[ .-]?\d{2,5}){2,5}",
    r"(?:\d{1,3}[ .-])?\(\d{2,5}\)[ -]?\d{3,5}[ .-]?\d{2,5}(?:[ .-]?\d{2,5}){0,2}",
    r"0\d{1,4}[ /-]?\d{5,10}",
    r"\d{10,19}",
    r"(?=\d(?:[ .-]?\d){6})(?=0|[\d .-]*\d{3})\d{1,5}(?:[ .-]\d{2,5}){2,6}",
]
#: What each kind of personal data looks like, names aside. The first that fits counts.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w.]*\d)",
    "secret": r"\b(?:AKIA[0-9A-Z]{16}|(?:ghp|sk|pk|xox[a-z])[_-][A-Za-z0-9_-]{16,}|[0-9a-f]{32,64}|[0-9A-F]{32,64})\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "number": rf"(?<![\w.]|\d[-/])(?=[+(\d])(?!(?:{DATE}|{COUNT})(?![-./]?\d| \d{{3}}))(?:{'|'.join(NUMBERS)})(?!\w)",
}
OTHERS = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
TITLED = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(TITLES.values())})\.? {BETWEEN}\p{{Lu}}"
#: Every kind has an at sign, a digit or a title. Those are quick to look for.
HINT = f"[@0-9]|{TITLED}"
#: Surrogate first names by script and gender; surnames are made of syllables, as many as distinctness needs.
FIRST_NAMES = {
    ("latin", "woman"): "Anna Clara Elena Emma Ida Julia Laura Lena Maria Marta Nora Paula Rosa Sara Sofia Vera".split(),
    ("latin", "man"): "Adam Anton Carlo David Emil Felix Hugo Ivan Jonas Leo Lukas Marco Noah Oscar Paul Viktor".split(),
    ("latin", "person"): "Alex Chris Dana Eli Jules Kim Lee Lou Luca Mika Noel Robin Sam Sascha Toni Tracy".split(),
    ("cyrillic", "woman"): "Алла Анна Вера Галина Дарья Елена Инна Ирина Лидия Мария Нина Ольга Полина Раиса Софья Юлия".split(),
    ("cyrillic", "man"): "Антон Борис Вадим Глеб Денис Егор Иван Игорь Кирилл Лев Максим Никита Олег Павел Роман Юрий".split(),
    ("cyrillic", "person"): "Валя Женя Паша Саша Слава Шура".split(),
}
SYLLABLES = {"latin": "ba do fe gi ka lo mu na pe ri sa to va we zi lu".split(), "cyrillic": "ба до фе ги ка ло му на пе ри са то ва ве зи лу".split()}


def _nibble(digest: Column, i: Column) -> Column:
    """Digit number ``i`` of a hexadecimal digest, from 0 to 15; it starts again after the last."""
    return F.instr(F.lit("123456789abcdef"), F.substr(digest, F.pmod(i, F.lit(128)) + 1, F.lit(1)))


def _spread(digest: Column, i: Column, n: int) -> Column:
    """A number below ``n`` from two digits of the digest."""
    return F.pmod(_nibble(digest, 2 * i) * 16 + _nibble(digest, 2 * i + 1), F.lit(n))


def _kind(entity: Column) -> Column:
    kind = F.lit("number")
    for name, pattern in reversed(list(KINDS.items())):
        kind = F.when(F.regexp_like(entity, F.lit(f"^(?:{pattern})$")), F.lit(name)).otherwise(kind)
    return kind


def _same(kind: Column, entity: Column) -> Column:
    """What is equal for all spellings of one entity: no punctuation in numbers, no case in addresses."""
    return F.when(kind.isin("number", "iban"), F.regexp_replace(entity, "[^0-9A-Z]", "")).when(kind == "email", F.lower(entity)).otherwise(entity)


def _letters(digest: Column, text: Column) -> Column:
    """``text`` with every digit and letter replaced by another of its kind; hexadecimal stays hexadecimal."""
    small = F.when(F.regexp_like(text, F.lit("^[0-9a-f]+$")), F.lit(6)).otherwise(F.lit(26))

    def other(c: Column, i: Column) -> Column:
        def moved(alphabet: str, n: Column) -> Column:
            at = F.pmod(F.instr(F.lit(alphabet), c) - 1 + _spread(digest, i, 251), n)
            return F.substr(F.lit(alphabet), at + 1, F.lit(1))

        return (
            F.when(c.between("0", "9"), moved("0123456789", F.lit(10)))
            .when(c.between("a", "z"), moved("abcdefghijklmnopqrstuvwxyz", small))
            .when(c.between("A", "Z"), moved("ABCDEFGHIJKLMNOPQRSTUVWXYZ", F.lit(26)))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _surrogate(kind: Column, same: Column, key: str, turn: Column) -> Column:
    """The replacement of an entity in its plain spelling. Another ``turn`` gives another one."""
    digest = F.sha2(F.concat_ws("\u001f", F.lit(key), kind, same, turn.cast("string")), 512)

    def made(script: str, length: Column) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        return F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), length), lambda i: F.get(syllables, _nibble(digest, i))), ""))

    def first(script: str, gender: str) -> Column:
        names = FIRST_NAMES[script, gender]
        name = F.get(F.array(*map(F.lit, names)), F.pmod(_nibble(digest, F.lit(0)), F.lit(len(names))))
        return F.when(turn == 0, name).otherwise(F.concat(name, F.lit("-"), made(script, turn + 2)))

    cyrillic = F.regexp_like(same, F.lit(r"\p{IsCyrillic}"))
    names = F.when(kind == "surname", F.when(cyrillic, made("cyrillic", turn + 3)).otherwise(made("latin", turn + 3)))
    for gender in TITLES:
        names = names.when(kind == gender, F.when(cyrillic, first("cyrillic", gender)).otherwise(first("latin", gender)))
    host = F.array_join(F.transform(F.sequence(F.lit(40), F.lit(47)), lambda i: F.substr(F.lit("abcdefghijklmnop"), _nibble(digest, i) + 1, F.lit(1))), "")
    address = F.concat(_letters(digest, F.substring_index(same, "@", 1)), F.lit("@"), host, F.lit(".example"))
    ip = F.concat_ws(".", F.lit("10"), *[_spread(digest, F.lit(i), 256).cast("string") for i in range(3)])
    return F.when(kind == "email", address).when(kind.isin("surname", *TITLES), names).when(kind == "ip", ip).otherwise(_letters(digest, same))


def _spelled(kind: Column, entity: Column, surrogate: Column) -> Column:
    """A number's surrogate with the spaces, brackets and dashes of the entity."""
    filled = F.aggregate(
        F.split(entity, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda done, c: F.when(F.regexp_like(c, F.lit("[0-9A-Z]")), F.struct(F.concat(done["text"], F.substr(surrogate, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))),
    )["text"]
    return F.when(kind.isin("number", "iban"), filled).otherwise(surrogate)


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``same`` and ``surrogate`` for each different entity, no two of a kind alike.

    None equals a real entity either, but for first names: those are common, and the surnames beside them are invented.
    """
    table = materialize(entities.select("kind", "same").distinct().withColumn("turn", F.lit(0)), "surrogates")
    while True:
        made = table.withColumn("surrogate", _surrogate(F.col("kind"), F.col("same"), key, F.col("turn")))
        real = table.select(F.col("kind").alias("of"), F.col("same").alias("taken"))
        order = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("turn", "same"))
        checked = materialize(
            made.join(real, (F.col("kind") == F.col("of")) & (F.col("surrogate") == F.col("taken")) & ~F.col("kind").isin(*TITLES), "left").withColumn("again", F.col("taken").isNotNull() | (order > 1)).drop("of", "taken"),
            "surrogates",
        )
        if checked.where("again").isEmpty():
            return checked.select("kind", "same", "surrogate")
        table = checked.select("kind", "same", (F.col("turn") + F.col("again").cast("int")).alias("turn"))


def _people(text: Column) -> dict[str, Column]:
    """The words of names after titles in ``text``, by kind: surnames, and first names by gender. Each word has one kind."""
    academic = rf"(?:(?:{TITLES['person']})\.? )*"
    names = {gender: F.regexp_extract_all(text, F.lit(rf"(?<![\p{{L}}\p{{N}}])(?:{titles})\.? {academic}({NAME})"), F.lit(1)) for gender, titles in TITLES.items()}
    words = {"surname": F.array_distinct(F.transform(F.concat(*names.values()), lambda name: F.regexp_extract(name, f"({WORD})$", 1)))}
    for gender, full in names.items():
        firsts = F.flatten(F.transform(full, lambda name: F.regexp_extract_all(F.regexp_replace(name, f"{WORD}$", ""), F.lit(WORD), F.lit(0))))
        words[gender] = F.array_except(firsts, F.concat(*words.values()))
    return words


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda word: F.struct(word.alias("entity"), F.lit(kind).alias("kind"))


def _places(people: dict[str, Column]) -> Column:
    """A pattern for all that is replaced in a text: personal data, surnames, and first names before another name."""

    def any_of(words: Column) -> Column:
        # In falling order, longer words come before those that they begin with.
        return F.array_join(F.sort_array(words, asc=False), "|")

    surnames, firsts = people["surname"], F.concat(*[people[gender] for gender in TITLES])
    before = F.when(F.size(firsts) > 0, F.concat(F.lit("|(?:"), any_of(firsts), F.lit(rf")(?= {BETWEEN}\p{{Lu}})"))).otherwise("")
    names = F.concat(F.lit(r"|(?<![\p{L}\p{N}])(?:(?:"), any_of(surnames), F.lit(")"), before, F.lit(r")(?![\p{L}\p{N}])"))
    return F.concat(F.lit(OTHERS), F.when(F.size(surnames) > 0, names).otherwise(""))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``replaced``, the number of places changed.

    Finds e-mail and IP addresses, phone, card and account numbers, secrets
    such as access keys, and people: a name after a title, and from then on its
    surname anywhere in the same text, with the first names before it. Each
    word of a name has its own surrogate, so Mr John Smith, John Smith and
    Smith stay one person. Dates and counts are left alone.

    An entity's surrogate depends on ``key`` and the entity, so it is the same
    in every document and spelling; format, script and gender stay. A first
    name after titles such as Dr takes its gender from another title in the
    text, if there is one. Different entities never share a surrogate:
    collisions are looked for among all entities of the table and resolved.

    Null texts stay null, and texts without personal data are unchanged; an
    empty table gives an empty result. Rows may repeat, and so may ``doc_id``;
    a column named ``replaced`` is replaced. Only texts with personal data are
    shuffled.
    """
    docs = docs.drop("replaced")
    has = F.coalesce(F.regexp_like("text", F.lit(HINT)) & F.regexp_like("text", F.lit(f"{OTHERS}|{TITLED}")), F.lit(False))
    people = _people(F.col("text"))
    others = F.transform(F.array_distinct(F.regexp_extract_all("text", F.lit(OTHERS), F.lit(0))), lambda e: F.struct(e.alias("entity"), _kind(e).alias("kind")))
    words = [F.transform(people[kind], _of_kind(kind)) for kind in people]
    found = docs.where(has).select("doc_id", F.explode(F.concat(others, *words)).alias("of")).select("doc_id", "of.*")
    found = materialize(found.withColumn("same", _same(F.col("kind"), F.col("entity"))), "entities")
    new = found.join(distinct_surrogates(found, key), ["kind", "same"]).select("doc_id", "entity", _spelled(F.col("kind"), F.col("entity"), F.col("surrogate")).alias("new"))
    # Texts with the same id may take a first name for a woman's and a man's; one surrogate serves both.
    new = new.groupBy("doc_id", "entity").agg(F.min("new").alias("new"))
    told = new.groupBy(F.col("doc_id").alias("of")).agg(F.map_from_entries(F.collect_set(F.struct("entity", "new"))).alias("new"))
    joined = docs.where(has).join(told, F.col("doc_id").eqNullSafe(F.col("of")), "left")
    pattern = _places(people)
    places, between = F.regexp_extract_all("text", pattern, F.lit(0)), F.split("text", pattern, -1)
    text = F.array_join(F.zip_with(between, F.transform(places, lambda e: F.coalesce(F.col("new")[e], e)), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns], F.size(places).alias("replaced"))
    return docs.where(~has).withColumn("replaced", F.lit(0)).unionByName(changed)
