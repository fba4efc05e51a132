"""Surrogates for personal data: keyed replacements of the same type, gender, script and format.

Found are e-mail addresses, IPv4 addresses, phone numbers in international and national formats,
card and social security numbers, and whole names behind a form of address.  Each person, number
or address gets one surrogate, derived from a secret key and its plain form: a name without its
title, a number without its separators, an address in lower case.  So all its mentions stay
together across documents however they are written (coreference), and nobody without the key can
link a surrogate to its origin.  Each mention keeps its own title, separators and capitals.
Digits stay digits and letters letters, card numbers keep a valid or invalid check digit, and
surnames are drawn by script and by the gender of the address.

Two plain forms never share a surrogate, and no surrogate is a plain form that occurs in the
corpus: clashes are looked for over all of them and drawn again until none is left.

Everything runs as DataFrame expressions.  Defined results: null and empty texts stay as they
are; repeated rows get equal results; further columns pass through untouched, except one named
``n_replaced``, which the result takes the place of.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.texts import read_table, stored

_WORD = r"\p{L}\p{M}0-9._%+-"
_TITLES_MALE = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "господин", "κύριος"]
_TITLES_FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "κυρία"]
_TITLES_OPEN = ["Dr", "Prof"]
_TITLE = rf"(?:(?:{'|'.join(_TITLES_MALE + _TITLES_FEMALE + _TITLES_OPEN)})\.? )+"
# Names have inner capitals, apostrophes and hyphens, but no possessive s and no generation.
_PART = r"['’-]\p{L}[\p{L}\p{M}]+"
_NAME = rf"(?!(?:Jr|Sr|II|III|IV)(?!\p{{L}}))\p{{Lu}}(?:[\p{{L}}\p{{M}}]+(?:{_PART})*|(?:{_PART})+)"
_INITIALS = r"(?:\p{Lu}\.-?)+"
_PARTICLE = "(?:van|von|vom|zu|zur|der|den|de|del|della|di|da|do|dos|du|la|le|el|al|bin|ibn|ter|ten)"
PATTERN = "|".join([
    rf"(?<![{_WORD}])[{_WORD}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{{2,}}",
    r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    # Phone numbers: North American, international, and further down national ones.
    r"\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    r"\+(?=(?:[ ./()-]{0,2}[0-9]){7})[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\))?(?:[ ./-]?[0-9]{1,4}+){1,6}+(?![0-9])",
    r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
    r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    r"\([0-9]{2,5}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
    r"(?<![0-9])(?<![0-9][.-])(?:(?:1[ .-])?[0-9]{3}(?:-[0-9]{3}-|\.[0-9]{3}\.| [0-9]{3} )[0-9]{4}"
    r"|0[1-9](?:[ .-][0-9]{2}){4}|0[0-9]{1,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,5})(?![0-9])",
    rf"(?<!\p{{L}}){_TITLE}(?:(?:{_INITIALS}|{_PARTICLE}) ?)*(?:[dl]['’])?{_NAME}"
    rf"(?: (?:(?:{_INITIALS}|{_PARTICLE}) )*(?:[dl]['’])?{_NAME})*",
])
# Names by script; surnames by gender where it shows in them, given names that suit any gender.
_GIVEN = {
    "latin": ["Alex", "Andrea", "Camille", "Charlie", "Dominique", "Jamie", "Kim", "Lou",
              "Luca", "Morgan", "Noa", "Robin", "Sam", "Sascha", "Toni", "Yael"],
    "cyrillic": ["Саша", "Женя", "Валя", "Слава", "Паша", "Шура", "Вася", "Мирослава"],
    "greek": ["Άλεξ", "Χάρις", "Κρις", "Νικ", "Σαμ", "Ρόμπιν", "Τόνι", "Λου"],
}
_NAMES = {
    ("latin", "any"): ["Adler", "Barker", "Castell", "Dorn", "Ellery", "Farrow", "Garland", "Hollis",
                       "Ingram", "Jardin", "Keller", "Lorca", "Marlow", "Norden", "Orwin", "Prado"],
    ("cyrillic", "male"): ["Белов", "Волков", "Громов", "Жуков", "Зимин", "Котов", "Лапин", "Орлов"],
    ("cyrillic", "female"): ["Белова", "Волкова", "Громова", "Жукова", "Зимина", "Котова", "Лапина", "Орлова"],
    ("greek", "male"): ["Αλεξίου", "Βασιλάκης", "Γαλάνης", "Δημάκης", "Ζερβός", "Καρράς", "Λιάπης", "Μανός"],
    ("greek", "female"): ["Αλεξίου", "Βασιλάκη", "Γαλάνη", "Δημάκη", "Ζερβού", "Καρρά", "Λιάπη", "Μανού"],
}
_LETTERS = "bcdfghjklmnpqrst"  # one for each hexadecimal digit


def has_personal_data(text: str = "text") -> Column:
    """True where the pattern matches; most texts are ruled out by simpler tests."""
    maybe = F.col(text).contains("@") | F.col(text).rlike(r"[0-9][0-9.\- ][0-9.]")
    for title in _TITLES_MALE + _TITLES_FEMALE + _TITLES_OPEN:
        maybe = maybe | F.col(text).contains(f"{title} ") | F.col(text).contains(f"{title}. ")
    return maybe & F.col(text).rlike(PATTERN)


def _digest(key: str, *parts: Column) -> Column:
    """A keyed hash as hexadecimal digits."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts], F.lit(key)), 256)


def _reshaped(value: Column, digest: Column) -> Column:
    """``value`` with every digit and letter replaced by one of its kind."""
    def swap(c: Column, i: Column) -> Column:
        hexadecimal = F.substring(digest, i % 64 + 1, F.lit(1))
        letter = F.translate(hexadecimal, "0123456789abcdef", _LETTERS)
        return (F.when(c.rlike("[0-9]"), F.translate(hexadecimal, "abcdef", "284173"))
                 .when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"\p{L}"), letter).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _check_sum(digits: Column) -> Column:
    """Sum of the digits, every second from the right doubled, modulo ten."""
    at = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)))
    return F.aggregate(at, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10


def _script(name: Column) -> Column:
    return (F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").when(name.rlike(r"\p{IsGreek}"), "greek")
             .otherwise("latin"))


def _drawn(names: list[str], digest: Column, attempt: Column) -> Column:
    """A pair of names where one was taken, and more of them the more are taken."""
    pool = F.array(*[F.lit(n) for n in names])
    return F.array_join(F.transform(F.sequence(F.lit(0), F.least(attempt, F.lit(12))), lambda i: pool[
        F.conv(F.substring(digest, i * 4 + 1, 4), 16, 10).cast("int") % len(names)]), "-")


def _name_words(mention: Column) -> Column:
    """``(word, kind)`` of each word behind the title; the kind is null where a word is no name."""
    title = F.regexp_extract(mention, f"^{_TITLE}", 0)
    words = F.split(F.substring(mention, F.length(title) + 1, F.length(mention)), " ")
    female = title.rlike(rf"(?:{'|'.join(_TITLES_FEMALE)})\.? ")
    male = title.rlike(rf"(?:^| )(?:{'|'.join(_TITLES_MALE)})\.? ")

    def kind(word: Column, i: Column) -> Column:
        # Behind a title for any gender the ending of the surname tells it.
        gender = F.when(female | (~male & word.rlike("[аяηαω]$")), "female").otherwise("male")
        surname = F.when(_script(word) == "latin", "latin any").otherwise(F.concat_ws(" ", _script(word), gender))
        return (F.when(word.rlike(rf"^(?:{_PARTICLE}|{_INITIALS})$"), F.lit(None))
                 .when(i < F.size(words) - 1, F.concat(F.lit("given "), _script(word))).otherwise(surname))
    return F.transform(words, lambda w, i: F.struct(w.alias("word"), kind(w, i).alias("kind")))


def _is_number(mention: Column) -> Column:
    return mention.rlike(r"^[+(0-9][0-9+(). /-]*$")


def _number(mention: Column) -> Column:
    """Kind and digits of a number; North American phone numbers go without their leading 1."""
    digits = F.regexp_replace(mention, "[^0-9]", "")
    return (F.when(mention.rlike(r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$"), F.concat(F.lit("ip:"), mention))
             .when(mention.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), F.concat(F.lit("ssn:"), digits))
             .when(mention.rlike("^(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})$"), F.concat(F.lit("card:"), digits))
             .when(digits.rlike("^1[0-9]{10}$"), F.concat(F.lit("phone:"), F.substring(digits, 2, 10)))
             .otherwise(F.concat(F.lit("phone:"), digits)))


def plain_forms(mention: Column) -> Column:
    """What a mention names, as ``kind:value`` strings free of its spelling; one for each name."""
    names = F.transform(F.filter(_name_words(mention), lambda w: w["kind"].isNotNull()),
                        lambda w: F.concat(w["kind"], F.lit(":"), F.lower(w["word"])))
    return (F.when(mention.contains("@"), F.array(F.concat(F.lit("mail:"), F.lower(mention))))
             .when(_is_number(mention), F.array(_number(mention))).otherwise(names))


def surrogate(plain: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a plain form at the given attempt, with its kind in front."""
    kind = F.substring_index(plain, ":", 1)
    value = F.substring(plain, F.length(kind) + 2, F.length(plain))
    digest = _digest(key, plain, attempt)
    domain = F.substring_index(value, "@", -1)
    # Addresses of one domain stay together; its last part stays as it is.
    hidden = F.regexp_replace(domain, r"\.[A-Za-z]+$", "")
    # A shape may be used up, as one-letter addresses of one domain are; then they grow longer.
    more = F.translate(F.substring(_digest(key, digest), F.lit(1), F.floor(attempt / 3).cast("int")),
                       "0123456789abcdef", _LETTERS)
    email = F.concat(_reshaped(F.substring_index(value, "@", 1), digest), more, F.lit("@"),
                     _reshaped(hidden, _digest(key, hidden)), F.lit("."), F.substring_index(domain, ".", -1))
    octets = F.concat_ws(".", *[(F.conv(F.substring(digest, 1 + 4 * i, 4), 16, 10).cast("int") % 254 + 1)
                                .cast("string") for i in range(4)])
    shaped = _reshaped(value, digest)
    # Ten digits are a North American number; others begin with a country code or a zero.
    phone = F.when((F.length(value) == 10) & ~value.startswith("0"), shaped).otherwise(
        F.concat(F.left(value, F.lit(1)), F.substring(shaped, F.lit(2), F.length(value))))
    head = F.substring(shaped, F.lit(1), F.length(value) - 1)
    missing = (_check_sum(value) - _check_sum(F.concat(head, F.lit("0"))) + 10) % 10
    out = (F.when(kind == "mail", email).when(kind == "ip", octets).when(kind == "phone", phone)
            .when(kind == "ssn", shaped).when(kind == "card", F.concat(head, missing.cast("string"))))
    for script, names in _GIVEN.items():
        out = out.when(kind == f"given {script}", _drawn(names, digest, attempt))
    for (script, gender), names in _NAMES.items():
        out = out.when(kind == f"{script} {gender}", _drawn(names, digest, attempt))
    return F.concat(kind, F.lit(":"), out)


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """``(value, surrogate)``, one to one, for the distinct plain forms of ``values(value)``."""
    drawn = stored(values.distinct().withColumn("attempt", F.lit(0))
                         .withColumn("surrogate", surrogate(F.col("value"), F.col("attempt"), key)), "surrogates")
    while True:
        # The smallest value keeps a surrogate that several drew; one that is in use keeps none.
        first = drawn.groupBy("surrogate").agg(F.min("value").alias("first"), F.count(F.lit(1)).alias("n"))
        taken = first.join(drawn.select(F.col("value").alias("used")), F.lower("surrogate") == F.col("used"),
                           "left_semi").select("surrogate", F.lit(None).cast("string").alias("first"))
        clashes = taken.unionByName(first.where("n > 1").select("surrogate", "first")).groupBy("surrogate").agg(
            F.min(F.struct("first")).alias("keeper"))
        clashes = stored(clashes.select("surrogate", F.col("keeper.first").alias("first")), "surrogate-clashes")
        if clashes.isEmpty():
            return drawn.select("value", "surrogate")
        again = F.col("clash") & ~F.col("value").eqNullSafe(F.col("first"))
        attempt = F.when(again, F.col("attempt") + 1).otherwise(F.col("attempt"))
        drawn = stored(drawn.join(clashes.withColumn("clash", F.lit(True)), "surrogate", "left")
                            .withColumn("clash", F.coalesce("clash", F.lit(False)))
                            .select("value", attempt.alias("attempt"))
                            .withColumn("surrogate", surrogate(F.col("value"), F.col("attempt"), key)), "surrogates")


def _other_initials(word: Column, key: str) -> Column:
    """Initials, each alphabet turned by a step that the key gives."""
    step = int(hashlib.sha256(f"{key}\x1finitials".encode()).hexdigest(), 16)
    alphabets = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"]
    turned = [a[i:] + a[:i] for a in alphabets for i in [step % (len(a) - 1) + 1]]
    return F.translate(word, "".join(alphabets), "".join(turned))


def _rewritten(mention: Column, names: Column, key: str) -> Column:
    """A mention with the surrogates of ``names``, in its own format."""
    def drawn(plain: Column) -> Column:
        found = F.element_at(names, plain)
        return F.substring(found, F.length(F.substring_index(plain, ":", 1)) + 2, F.length(found))
    email = F.array_join(F.transform(F.split(drawn(F.concat(F.lit("mail:"), F.lower(mention))), ""), lambda c, i: F.when(
        F.substring(mention, i + 1, F.lit(1)).rlike(r"\p{Lu}"), F.upper(c)).otherwise(c)), "")
    plain = _number(mention)
    digits = F.regexp_replace(mention, "[^0-9]", "")
    lead = F.left(digits, F.length(digits) - F.length(F.substring_index(plain, ":", -1)))
    fill = F.concat(lead, drawn(plain))
    number = F.when(plain.startswith("ip:"), drawn(plain)).otherwise(F.array_join(F.transform(
        F.split(mention, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(fill, F.length(F.regexp_replace(
            F.left(mention, i + 1), "[^0-9]", "")), F.lit(1))).otherwise(c)), ""))
    words = F.array_join(F.transform(_name_words(mention), lambda w: F.when(w["kind"].isNotNull(), drawn(
        F.concat(w["kind"], F.lit(":"), F.lower(w["word"])))).when(w["word"].rlike(rf"^{_INITIALS}$"), _other_initials(
            w["word"], key)).otherwise(w["word"])), " ")
    return (F.when(mention.contains("@"), email).when(_is_number(mention), number)
             .otherwise(F.concat(F.regexp_extract(mention, f"^{_TITLE}", 0), words)))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and the number of replaced mentions in ``n_replaced``."""
    mentions = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    found = stored(docs.where(has_personal_data()).select(
        F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(mentions)).alias("mention")).distinct()
        .select("text_key", F.explode(plain_forms(F.col("mention"))).alias("value")).distinct(), "personal-data")
    docs = docs.drop("n_replaced")
    names = surrogate_table(found.select("value"), key)
    by_text = stored(found.join(names, "value").groupBy(F.col("text_key").alias("__key")).agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("__names")), "replacements")
    # Only texts with personal data move; the others go straight through.
    concerned = F.coalesce(has_personal_data(), F.lit(False))
    moved = docs.where(concerned).join(by_text, F.xxhash64("text") == F.col("__key"))
    between = F.split("text", PATTERN, -1)
    named = F.concat(F.array(F.lit("")), F.transform(mentions, lambda m: _rewritten(m, F.col("__names"), key)))
    swapped = F.array_join(F.zip_with(named, between, lambda name, rest: F.concat(name, rest)), "")
    replaced = moved.select(*[swapped.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
                            F.size(mentions).cast("long").alias("n_replaced"))
    return docs.where(~concerned).withColumn("n_replaced", F.lit(0).cast("long")).unionByName(replaced)


def documents_with_surrogates(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """The documents with surrogates for personal data.  ``key`` is the secret to keep, by default
    the session's ``spark.formsift.surrogateKey``.  Without either, each run draws a key that is
    forgotten afterwards, so surrogates of two runs can't be compared."""
    key = key or spark.conf.get("spark.formsift.surrogateKey", None) or secrets.token_hex(32)
    return replace_personal_data(read_table(spark, root, "documents").select("doc_id", "text"), key)
