"""Replacing personal data by made-up data of the same kind, in built-in Spark expressions only.

Every distinct piece of personal data gets one surrogate in the whole corpus,
so texts that spoke of the same person or account still do. Surrogates follow
from a secret key; they keep kind, format, case, script and, for names, gender.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.storage import written

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Titles by the gender that they tell, if any.
TITLES = {"male": ("Mr", "Mister", "Sir", "Herrn", "Herr", "Hr", "Monsieur", r"M\.", "Señor", "Sr", "Don", "Signor"),
          "female": ("Mrs", "Ms", "Miss", "Lady", "Frau", r"Fr\.", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita", "Srta",
                     "Doña", "Doctora", "Dra", "Profesora", "Signora"),
          "": ("Dr", "Doctor", "Doktor", "Docteur", "Prof", "Professor", "Professeur", "Profesor", "Mx")}
#: Common English, French, German and Spanish given names, which tell a name without a title.
KNOWN_NAMES = {
    "male": ("James", "John", "Robert", "Michael", "William", "David", "Richard", "Joseph", "Thomas", "Charles", "Daniel", "Matthew", "Andrew",
             "Jean", "Pierre", "Michel", "Jacques", "François", "Nicolas", "Philippe", "Laurent", "Julien", "Antoine",
             "Hans", "Peter", "Wolfgang", "Klaus", "Jürgen", "Stefan", "Andreas", "Matthias", "Sebastian", "Markus",
             "José", "Juan", "Antonio", "Manuel", "Francisco", "Javier", "Carlos", "Miguel", "Luis", "Pedro", "Pablo", "Alejandro"),
    "female": ("Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Barbara", "Susan", "Jessica", "Sarah", "Karen", "Emily", "Anna",
               "Marie", "Nathalie", "Isabelle", "Sophie", "Catherine", "Françoise", "Monique", "Camille", "Julie", "Claire",
               "Ursula", "Monika", "Petra", "Sabine", "Claudia", "Katrin", "Anja", "Birgit", "Heike",
               "María", "Carmen", "Ana", "Isabel", "Lucía", "Marta", "Elena", "Cristina", "Pilar")}
#: Given names for surrogates.
GIVEN_NAMES = {"male": ("Adam", "Bruno", "Daniel", "Emil", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Simon"),
               "female": ("Alma", "Clara", "Diana", "Emma", "Flora", "Helena", "Julia", "Laura", "Maria", "Nora", "Olivia", "Sara")}

#: A word that announces a secret, up to where that begins.
_ANNOUNCED = r"""(?i:token|passw(?:or)?d|secret|api_?key)["']? ?[=:] ?["']?"""

#: What stands before a name and is kept: titles, or words with which people introduce themselves.
_TITLED = rf"(?:(?:{'|'.join(t for own in TITLES.values() for t in own)})\.? ){{1,3}}"
_INTRODUCED = r"(?:[Mm]y name is|[Jj]e m['’]appelle|[Mm]on nom est|[Ii]ch hei(?:ß|ss)e|[Mm]ein Name ist|[Mm]e llamo|[Mm]i nombre es) "
#: A capitalized name, such as Smith, McDonald, O'Brien or Jean-Pierre, and a family name with what may stand before it.
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:-?\p{Lu}\p{Ll}+)*+"
_FAMILY = rf"(?:(?:de la|de|del|du|van der|van den|van|von|zu) )?{_NAME}"
#: Words that make a place, a body or a job of what looks like a name.
_NO_NAME = (r"(?!(?:Street|Road|Avenue|River|Bay|Island|Park|Bridge|Airport|University|College|School|Hospital|Church|"
            r"Software|Engineer|Manager|Developer|Analyst|Director|Data|Product|Project)(?!\p{L}))")
_KNOWN = (rf"(?<!(?:San|Santa|Saint|St|St\.|Sankt|Fort|Port|King|Queen|Prince) )(?:{'|'.join(n for own in KNOWN_NAMES.values() for n in own)})"
          rf"(?:-\p{{Lu}}\p{{Ll}}+)?(?: \p{{Lu}}\.)? {_NO_NAME}{_FAMILY}")

#: National phone numbers are no part of a longer row of numbers, and no amount.
_NATIONAL = (r"(?<!\d[ .,:/\-]?)(?<![$€£] ?)(?:"
             r"0[1-9](?:[ .\-]\d\d){4}"  # 06 12 34 56 78
             r"|(?:\(0\d{2,4}\) ?|0\d{2,4}(?: ?[/\-] ?| ))(?:\d{5,8}|\d{3,4}(?:[ \-]\d{2,4}){1,3})"  # 030 12345678, 020 7946 0958
             r"|[2-9]\d\d \d{3} \d{4}"  # 555 123 4567
             r"|[6-9]\d\d(?: \d{3}){2}|[6-9]\d\d(?: \d\d){3}|[89]\d \d{3} \d\d \d\d"  # 612 345 678, 612 34 56 78, 91 123 45 67
             r")(?!\d)(?![ .,\-]\d+(?!\w))(?! ?(?:[$€£%]|(?i:euros?|dollars?|pesos|people|habitants|habitantes|personas|personnes|einwohner|km|kg)(?!\p{L})))")

#: What counts as personal data, in the order in which patterns are tried, each
#: from the start of a word on: that keeps the search cheap.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+",
    "secret": rf"(?:AKIA|ASIA)[A-Z0-9]{{16}}(?![A-Za-z0-9])|gh[pousr]_[A-Za-z0-9]{{36,}}|{_ANNOUNCED}[A-Za-z0-9_+/\-]{{8,}}",
    "account": r"(?:\d{13,19}|(?:\d{4}[ \-]){3}\d{4}|\d{3}-\d{2}-\d{4}|[A-Z]{2}\d{2}[A-Z0-9]{11,30})(?![A-Za-z0-9])",
    "address": rf"(?<!\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\d)(?!\.\d)",
    "phone": r"(?:\+\d{1,3}[ .\-]?)?\(\d{3}\)[ .\-]?\d{3}[ .\-]\d{4}(?!\d)|(?<![.\-])\d{3}[.\-]\d{3}[.\-]\d{4}(?!\d)"
             r"|\+\d{9,15}(?!\d)|\+\d{1,3}(?:[ .\-]\d{2,8}){2,5}(?!\d)"
             # +33 6 12 34 56 78, +49 (0)30 1234567
             r"|\+(?=(?:[ .()/\-]{0,3}\d){8})\d{1,3} ?(?:\(0\) ?)?\d{1,8}(?:[ .\-/]\d{2,8}){1,5}(?!\d)"
             rf"|(?=[(\d]){_NATIONAL}",
    "name": rf"(?:(?=\p{{Lu}})(?:{_TITLED}{_NO_NAME}(?:{_NAME} )?{_FAMILY}|{_KNOWN})|{_INTRODUCED}(?:{_NAME} )?{_FAMILY})(?!\p{{L}})",
}
ANY = rf"(?<![A-Za-z0-9])(?:{'|'.join(PATTERNS.values())})"
NAMES = rf"(?<![A-Za-z0-9])(?:{PATTERNS['name']})"

#: Characters that stand in for each other.
_HEX = ("0123456789", "abcdef")
_PLAIN = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SPOKEN = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèìòùäöü")
#: Letters of other scripts, by the small and capital characters that they replace.
_SCRIPTS = {
    r"[\p{IsGreek}&&\P{Lu}]": "αβγδεζηθικλμνξοπρστυφχψω", r"[\p{IsGreek}&&\p{Lu}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    r"[\p{IsCyrillic}&&\P{Lu}]": "абвгдежзийклмнопрстуфхцчшщъыьэюя", r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}

#: Attempts after which surrogates grow, so that short names and numbers never run out of them.
SAME_LENGTH = 3


def _letter(letters: str, draw: Column) -> Column:
    return F.substring(F.lit(letters), (F.pmod(draw, F.lit(len(letters))) + 1).cast("int"), F.lit(1))


def _drawn(seed: Column, text: Column, classes) -> Column:
    """``text`` with each letter or digit drawn anew from its class.

    Other letters are drawn from their script, or from plain ones of the same case, so none is left. Other characters stay.
    """
    def one(i: Column) -> Column:
        c, draw = F.substring(text, i, F.lit(1)), F.xxhash64(seed, i)
        out = F.when(F.lit(False), c)
        for own in classes:
            out = out.when(F.lit(own).contains(c), _letter(own, draw))
        for pattern, letters in _SCRIPTS.items():
            out = out.when(c.rlike(pattern), _letter(letters, draw))
        return out.otherwise(c)

    return F.when(F.length(text) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), "")).otherwise("")


def surrogate(kind: Column, entity: Column, is_woman: Column, attempt: Column, key: str) -> Column:
    """A made-up replacement; another one for each attempt, and longer ones after the first few."""
    # A secret is replaced alike whatever announces it.
    fixed = F.regexp_extract(entity, f"^(?:A[KS]IA|gh[pousr]_|{_ANNOUNCED})", 0)
    rest = F.substring(entity, F.length(fixed) + 1, F.length(entity))
    seed = F.xxhash64(F.lit(key), kind, F.when(kind == "secret", rest).otherwise(entity), attempt)
    number = lambda i, n: F.pmod(F.xxhash64(seed, i), F.lit(n))
    growth = F.greatest(attempt - SAME_LENGTH, F.lit(0))
    longer = lambda text, by: F.concat(text, F.repeat(by, growth))
    # Addresses below the domain "example" can't belong to anyone.
    email = F.concat(_drawn(seed, longer(F.substring_index(entity, "@", 1), F.lit("n")), _SPOKEN), F.lit("@"),
                     _drawn(seed + 1, F.substring_index(entity, "@", -1), _SPOKEN), F.lit(".example"))
    secret = F.concat(fixed, F.when(rest.rlike("^[0-9a-f]+$"), _drawn(seed, longer(rest, F.lit("0")), _HEX))
                      .otherwise(_drawn(seed, longer(rest, F.lit("0")), _PLAIN)))
    digits = lambda text: F.call_function("luhn_check", F.regexp_replace(text, "[^0-9]", ""))
    account = _drawn(seed, longer(entity, F.lit("0")), _PLAIN)
    stem = F.left(account, F.length(account) - 1)
    # A card number with a right check digit gets one as well.
    card = F.when(digits(entity), F.concat(stem, F.element_at(F.filter(
        F.array(*[F.lit(str(i)) for i in range(10)]), lambda d: digits(F.concat(stem, d))), 1))).otherwise(account)
    address = F.concat_ws(".", *[(number(F.lit(i), 254) + 1).cast("string") for i in range(4)])
    country = F.regexp_extract(entity, r"^(?:\+\d{1,3}(?=\D)|\(?0)", 0)
    phone = F.concat(country, _drawn(seed, longer(F.substring(entity, F.length(country) + 1, F.length(entity)), F.lit("0")), _PLAIN))
    family = _drawn(seed, longer(entity, F.right(entity, F.lit(1))), _SPOKEN)
    # Given names are real ones of the same gender, and double or triple names once those run out.
    chosen = lambda names: F.array_join(F.transform(F.sequence(F.lit(0), growth), lambda i: F.element_at(
        F.array(*map(F.lit, names)), (number(i, len(names)) + 1).cast("int"))), "-")
    given = F.when(~entity.rlike(r"^\p{IsLatin}"), family).when(is_woman, chosen(GIVEN_NAMES["female"])).otherwise(chosen(GIVEN_NAMES["male"]))
    by_kind = {"email": email, "secret": secret, "address": address, "phone": phone, "family": family, "given": given}
    out = F.when(F.lit(False), entity)
    for name, value in by_kind.items():
        out = out.when(kind == name, value)
    return out.when(entity.rlike(r"^[\d \-]{13,}$"), card).otherwise(account)


def _distinct_surrogates(found: DataFrame, key: str) -> DataFrame:
    """``found`` (entity, kind, is_woman) with a ``surrogate`` each: none is shared, and none is itself an entity of its kind."""
    found = found.withColumn("attempt", F.lit(0))
    while True:
        made_up = surrogate(F.col("kind"), F.col("entity"), F.col("is_woman"), F.col("attempt"), key)
        found = written(found.select("entity", "kind", "is_woman", "attempt", made_up.alias("surrogate")), "surrogates")
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "entity")) == 1
        known = found.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("known"))
        checked = found.withColumn("first", first).join(known, ["kind", "surrogate"], "left")
        taken = ~F.col("first") | F.col("known").isNotNull()
        if checked.where(taken).isEmpty():
            return found.select("entity", "kind", "surrogate")
        found = checked.withColumn("attempt", F.col("attempt") + taken.cast("int"))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct ``entity``, different for different ones.

    Given and family names get theirs separately, so a person keeps one name
    under every title, alone or with the given name.
    """
    kind = F.when(F.lit(False), "")
    for name, pattern in PATTERNS.items():
        kind = kind.when(F.col("entity").rlike(f"^(?:{pattern})$"), name)
    found = written(entities.select("entity").distinct().select("entity", kind.alias("kind")), "distinct_entities")
    before = F.regexp_extract("entity", f"^(?:{_TITLED}|{_INTRODUCED})", 0)
    names = found.where("kind = 'name'").withColumn("before", before).withColumn(
        "called", F.substring("entity", F.length("before") + 1, F.length("entity")))
    names = names.select("entity", "before", F.regexp_extract("called", r"^(\p{Lu}\S*) ", 1).alias("given"),
                         F.regexp_extract("called", r"(?:^| )((?:\p{Ll}+ )*)\S+$", 1).alias("particles"),
                         F.element_at(F.split("called", " "), -1).alias("family"))
    is_one = lambda column, words: F.col(column).rlike(rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")
    is_woman = is_one("given", KNOWN_NAMES["female"]) | (is_one("before", TITLES["female"]) & ~is_one("given", KNOWN_NAMES["male"]))
    parts = (found.where("kind is null or kind != 'name'").select("entity", F.coalesce("kind", F.lit("account")).alias("kind"), F.lit(False).alias("is_woman"))
             .unionByName(names.where("given != ''").groupBy(F.col("given").alias("entity")).agg(F.lit("given").alias("kind"), F.max(is_woman).alias("is_woman")))
             .unionByName(names.select(F.col("family").alias("entity"), F.lit("family").alias("kind"), F.lit(False).alias("is_woman")).distinct()))
    known = _distinct_surrogates(parts, key)
    part = lambda name: known.where(F.col("kind") == name).select(F.col("entity").alias(name), F.col("surrogate").alias(f"new_{name}"))
    full = names.join(part("family"), "family").join(part("given"), "given", "left").select(
        "entity", F.concat("before", F.coalesce(F.concat("new_given", F.lit(" ")), F.lit("")), "particles", "new_family").alias("surrogate"))
    return known.where("kind not in ('given', 'family')").select("entity", "surrogate").unionByName(full)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``replaced``, the number of places.

    Finds e-mail and network addresses, phone, card and account numbers,
    passwords and access keys, and names after a title, an introduction or a
    common given name (:data:`PATTERNS`).
    Equal entities get equal surrogates throughout, different ones different
    ones. Texts without any, null and empty ones included, stay as they are.
    ``docs`` needs a doc_id, which may be null or repeated; all columns are
    kept, but one named ``replaced`` is overwritten. ``key`` must stay secret: who
    knows it can test which surrogate a guess would get.
    """
    docs = docs.drop("replaced")
    # All but names hold one of a few marks, which are quick to rule out.
    has = F.coalesce((F.col("text").rlike("[0-9@=:]|A[KS]IA|gh[pousr]_") & F.col("text").rlike(ANY)) | F.col("text").rlike(NAMES), F.lit(False))
    private = docs.where(has)
    # Rows without an id are told apart by their text.
    row = F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256))
    found = private.select(row.alias("_id"), F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))).alias("entity"))
    found = written(found, "entities")
    known = (found.distinct().join(surrogates(found, key), "entity").groupBy("_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_known")))
    places = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    made_up = F.transform(places, lambda e: F.element_at(F.col("_known"), e))
    text = F.array_join(F.zip_with(F.concat(F.array(F.lit("")), made_up), F.split("text", ANY, -1), lambda a, b: F.concat(a, b)), "")
    changed = private.withColumn("_id", row).join(known, "_id").withColumns({"replaced": F.size(places), "text": text})
    return docs.where(~has).withColumn("replaced", F.lit(0)).unionByName(changed.drop("_id", "_known"))
