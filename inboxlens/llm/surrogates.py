"""Replaces personal data in texts by keyed surrogates of the same type and form.

Found are e-mail and IP addresses, bank accounts (IBAN), card, phone and social security
numbers, secrets, and names of persons after a title or a known given name, with all mentions
of these names in the same text.  The same original gets the same surrogate in every document, and different ones get different ones: surrogates that clash
with each other or with an original in the corpus are drawn again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from ipaddress import AddressValueError, IPv6Address

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.sources.storage import materialize, new_run_path

EMAIL = re.compile(r"[\w.%+-]*\w@\w[\w-]*(?:\.[\w-]+)+")
DIGITS = re.compile(r"[\d+(][\d ().+-]{5,}\d")
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
NUMBER = re.compile(
    rf"(?P<ip>(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))"
    r"|(?P<card>(?<!\d)(?:\d{4}[ -]?){3}\d{1,7}(?!\d))"
    r"|(?P<phone>(?<!\d)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d))"
)
IPV6 = re.compile(r"(?<![\w:])(?=[a-fA-F:]*\d)[0-9a-fA-F]{1,4}:[0-9a-fA-F:]*:[0-9a-fA-F]{0,4}(?![\w:])")
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
IBAN_CHECK = re.compile(r"\d\d(?<=[A-Z][A-Z]\d\d)")
SECRET = re.compile(r"[=:]\s*[\"']?(?=[_+/.-]*[^\W_])([\w+/.-]{12,})")
SECRET_NAME = re.compile(r"(?i)(?:token|secret|passw(?:or)?d|pwd|key)[\"']?\s*$")
HEX = re.compile(r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,}(?![0-9A-Za-z])")

# Common given names by script and gender; a name is replaced by another of its own list.
GIVEN_NAMES = {
    ("latin", "f"): "Anna Claire Elena Emily Julia Laura Linda Maria Mary Sarah Sophie Susan".split(),
    ("latin", "m"): "Carlos David Hans James John Lukas Michael Paul Peter Pierre Robert Thomas".split(),
    ("cyrillic", "f"): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    ("cyrillic", "m"): "Александр Андрей Дмитрий Иван Михаил Николай Сергей Юрий".split(),
    ("greek", "f"): "Άννα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "m"): "Γιώργος Γιάννης Δημήτρης Κώστας Νίκος".split(),
}
# Syllables that surnames are made of, and their endings by gender.
SYLLABLES = {
    "latin": "ba den far gel hol kin lan mar nor pel ros sen tor vil wen zan".split(),
    "cyrillic": "бар вор гал дан жар кор лан мир нор пет рос сар тан фил хар шил".split(),
    "greek": "βα γε δα κο λα μα νι πα ρο σα τα φι".split(),
}
ENDINGS = {("cyrillic", "f"): "ова", ("cyrillic", "m"): "ов", ("greek", "f"): "ου", ("greek", "m"): "ος"}
TITLES = {"Mr": "m", "Mr.": "m", "Herr": "m", "Mrs": "f", "Mrs.": "f", "Ms": "f", "Ms.": "f", "Frau": "f", "Mme": "f", "Señora": "f", "Señor": "m"}
TITLES |= dict.fromkeys(("Dr", "Dr.", "Prof", "Prof.", "Professor"), "unknown")
GENDER_OF = {name: group for group, names in GIVEN_NAMES.items() for name in names}
LEADS = frozenset(GENDER_OF) | frozenset(TITLES)
NAME = r"[^\W\d_]+(?:-[^\W\d_]+)?"
_any = lambda names: "(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")(?!\w)"
GIVEN = re.compile(_any(GENDER_OF))
# A title, given names or both; what follows is only looked at, as it may begin another person.
PERSON = re.compile(
    rf"(?<!\w)(?:(?P<title>{_any(TITLES)})(?=[ \t])(?:[ \t]+(?P<titled>{GIVEN.pattern}(?:(?:[ \t]+|-){GIVEN.pattern})*))?"
    rf"|(?P<given>{GIVEN.pattern}(?:(?:[ \t]+|-){GIVEN.pattern})*))"
    rf"(?=(?:[ \t]+[^\W\d_]\.)*(?:[ \t]+(?P<name>{NAME})(?:[ \t]+(?P<more>{NAME}))?)?)"
)
WORD = re.compile(NAME)
# German writes all nouns with capitals, so a second one after these need not be a name.
ONE_NAME = {"Herr", "Frau"}


def _script(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "latin"


def _persons(text: str) -> list[tuple[int, int, str]]:
    """The names of persons, and every other mention of these names in the text."""
    found, known = [], {}
    for m in PERSON.finditer(text):
        title, group = m["title"], "titled" if m["titled"] else "given"
        given = list(GIVEN.finditer(text, *m.span(group))) if m[group] else []
        is_name = lambda part: m[part] is not None and m[part][0].isupper() and m[part] not in LEADS
        parts = ["name"] if is_name("name") else []
        if parts and title and not given and title not in ONE_NAME and is_name("more") and len(m["more"]) > 1:
            parts.append("more")  # the first one is a given name that is not listed
        if parts or len(given) + bool(title) > 1:
            found += [(*g.span(), "given") for g in given]
            known |= {g[0]: "given" for g in given}
        for part in parts:
            script, gender = GENDER_OF[given[-1][0]] if given else (_script(m[part]), TITLES[title])
            kind = known.setdefault(m[part].lower(), f"surname {script} {gender}")
            found.append((*m.span(part), kind))
    if known:
        for m in WORD.finditer(text):
            for word in (m,) if "-" not in m[0] or m[0].lower() in known else re.finditer(r"[^-]+", m[0]):
                start = m.start() if word is m else m.start() + word.start()
                kind = known.get(word[0], known.get(word[0].lower())) if word[0][0].isupper() else None
                if kind and len(word[0]) > 1:
                    found.append((start, start + len(word[0]), kind))
    return found


def _iban_remainder(value: str) -> int:
    """The remainder by 97 of an account number, which is 1 for a valid one."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97


def _accounts(text: str) -> Iterator[tuple[int, int, str]]:
    for check in IBAN_CHECK.finditer(text):  # much rarer than capitals
        m = IBAN.match(text, check.start() - 2)
        value = m[0] if m else ""
        while value and _iban_remainder(value.replace(" ", "")) != 1:
            value = value.rpartition(" ")[0]  # the last group may be a word behind the number
        if len(value) > 12:
            yield m.start(), m.start() + len(value), "iban"


def _ipv6(text: str) -> Iterator[tuple[int, int, str]]:
    for m in IPV6.finditer(text):
        try:
            IPv6Address(m[0])
        except AddressValueError:  # a time of day, for example
            continue
        yield m.start(), m.end(), "ipv6"


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the personal data in a text, in order and without overlaps."""
    found = [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)] if "@" in text else []
    for run in DIGITS.finditer(text):
        low = max(0, run.start() - 1)
        found += [(m.start(), m.end(), m.lastgroup) for m in NUMBER.finditer(text, low, run.end() + 2) if m.end() <= run.end()]
    found += [(m.start(1), m.end(1), "secret") for m in SECRET.finditer(text) if SECRET_NAME.search(text, max(0, m.start() - 16), m.start())]
    found += [(m.start(), m.end(), "secret") for m in HEX.finditer(text)]
    found += _accounts(text)
    if "::" in text or text.count(":") > 6:
        found += _ipv6(text)
    if any(lead in text for lead in LEADS):
        found += _persons(text)
    found.sort(key=lambda x: (x[0], -x[1]))
    kept, end = [], 0
    for entity in found:
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


def canonical(kind: str, value: str) -> str:
    """What two mentions of the same thing have in common."""
    if kind == "ipv6":
        return IPv6Address(value).compressed
    if kind == "iban":
        return value.replace(" ", "")
    return value.lower() if kind in ("email", "secret") or kind.startswith("surname") else value if kind in ("ip", "given") else re.sub(r"\D", "", value)


def _draws(key: str, *parts: object) -> Iterator[int]:
    """An endless keyed stream of numbers below 2**16."""
    count = 0
    while True:
        block = blake2b(repr((*parts, count)).encode("utf-8", "replace"), key=key.encode()[:64]).digest()
        yield from (int.from_bytes(block[k : k + 2], "big") for k in range(0, 64, 2))
        count += 1


def _luhn(digits: str) -> int:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10


def draw(kind: str, value: str, key: str, attempt: int = 0) -> str:
    """A surrogate for a canonical value, itself in canonical form.

    Later attempts give longer ones, so surrogates never run out, however many originals there are.
    """
    draws = _draws(key, kind.split()[0], value, attempt)
    if kind == "given":
        names = GIVEN_NAMES[GENDER_OF[value]]
        order = sorted(names, key=lambda name: next(_draws(key, "order", name)))
        return order[(order.index(value) + 1) % len(order)]
    if kind.startswith("surname"):
        _, script, gender = kind.split()
        ending = ENDINGS.get((script, gender), ENDINGS.get((script, "m"), ""))
        parts = SYLLABLES[script]
        return "".join(parts[next(draws) % len(parts)] for _ in range(4 + attempt)) + ending
    if kind == "ip":
        return ".".join(str(1 + next(draws) % 254) for _ in range(4))
    if kind == "ipv6":  # in the range that is kept free for examples
        return IPv6Address("2001:db8:" + ":".join(f"{next(draws):x}" for _ in range(6))).compressed
    letters = lambda text: "".join(
        str(next(draws) % 10) if c.isdigit() else chr(97 + next(draws) % 26) if c.isalpha() else c for c in text
    )
    if kind == "email":
        name, _, domain = value.rpartition("@")
        host = _draws(key, "domain", domain)
        top = domain.rpartition(".")[2]
        label = "".join(chr(97 + next(host) % 26) for _ in range(8))
        return f"{letters(name + 'x' * attempt)}@{label}.example.{top if top in ('com', 'net', 'org') else 'com'}"
    if kind == "secret":
        return "".join("0123456789abcdef"[next(draws) % 16] if c in "0123456789abcdef" else letters(c) for c in value + "0" * attempt)
    if kind == "iban":
        account = value[:2] + "00" + letters(value[4:].lower()).upper()
        return f"{account[:2]}{98 - _iban_remainder(account):02}{account[4:]}"
    # Numbers keep their length as long as most of that length are free.
    digits = "".join(str(next(draws) % 10) for _ in range(len(value) + attempt // 8))
    if kind == "card" and _luhn(value) == 0:  # a valid check digit stays valid
        digits = next(digits[:-1] + c for c in "0123456789" if _luhn(digits[:-1] + c) == 0)
    return value[0] + digits[1:] if kind == "phone" else digits


def fitted(kind: str, surrogate: str, original: str) -> str:
    """A canonical surrogate in the written form of one mention: its case and separators."""
    if kind in ("card", "phone", "ssn"):
        digits = iter(surrogate)
        return "".join(next(digits) if c.isdigit() else c for c in original) + "".join(digits)
    if kind == "iban":
        characters = iter(surrogate)
        return "".join(c if c == " " else next(characters) for c in original)
    if original.isupper() and kind != "ip":
        return surrogate.upper()
    return surrogate.capitalize() if kind.startswith("surname") else surrogate


def replace_entities(text: str, key: str, attempts: dict[tuple[str, str], int]) -> tuple[str, int]:
    parts, at, entities = [], 0, find_entities(text)
    for start, end, kind in entities:
        value = canonical(kind, text[start:end])
        parts += [text[at:start], fitted(kind, draw(kind, value, key, attempts.get((kind, value), 0)), text[start:end])]
        at = end
    return "".join([*parts, text[at:]]), len(entities)


def _mentions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = {
            (key, kind, canonical(kind, text[start:end]))
            for key, text in zip(batch["_text_key"], batch["text"]) for start, end, kind in find_entities(text)
        }
        yield pd.DataFrame(sorted(rows), columns=["text_key", "kind", "value"])


def _drawn(key: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["kind"], batch["value"], batch["attempt"])
            yield batch.assign(surrogate=[draw(kind, value, key, attempt) for kind, value, attempt in rows])

    return run


def _redrawn(mentions: DataFrame, key: str, folder: str) -> DataFrame:
    """The values whose first surrogate clashes, as ``kind, value, attempt``."""
    schema = "kind string, value string, attempt int, surrogate string"
    values = mentions.where("kind <> 'given'").select("kind", "value").distinct()  # given names are permuted
    drawn = materialize(values.withColumn("attempt", F.lit(0)).mapInPandas(_drawn(key), schema), f"{folder}/drawn-0")
    step = 0
    while True:
        shared = drawn.groupBy("surrogate").agg(F.min("value").alias("keeper"), F.count_distinct("value").alias("n")).where("n > 1")
        twice = drawn.join(shared, "surrogate").where("value <> keeper").select("kind", "value")
        taken = drawn.join(drawn.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_semi").select("kind", "value")
        clashes = materialize(twice.union(taken).distinct(), f"{folder}/clashes-{step}")
        if clashes.isEmpty():
            return drawn.where("attempt > 0").select("kind", "value", "attempt")
        step += 1
        again = drawn.join(clashes.withColumn("clash", F.lit(1)), ["kind", "value"], "left")
        again = again.select("kind", "value", (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt"))
        drawn = materialize(again.mapInPandas(_drawn(key), schema), f"{folder}/drawn-{step}")


def _replaced(key: str):
    """The new text and the number of replacements, from a text and its redrawn surrogates."""

    def run(texts: pd.Series, redrawn: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, redrawn):
            attempts = {(r["kind"], r["value"]): r["attempt"] for r in own} if own is not None else {}
            rows.append((None, 0) if text is None else replace_entities(text, key, attempts))
        return pd.DataFrame(rows, columns=["text", "n_entities"])

    return F.pandas_udf(run, "text string, n_entities int").asNondeterministic()  # so that it runs once a row


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """Replaces personal data in the ``text`` of ``docs``.

    Returns the rows with all their columns and ``n_entities``, the number of replacements (a
    column of that name is overwritten).  Every row comes back, repeated ones too.  A null
    text stays null, an empty one empty.

    Surrogates depend on ``key`` and the original alone, unless two originals would share one:
    then all but one of them are drawn again, for the whole corpus alike.  Keep the key secret,
    and use the same one only for corpora that may be linked with each other.
    """
    folder = new_run_path(docs.sparkSession, "surrogates")
    keyed = docs.drop("n_entities").withColumn("_text_key", F.xxhash64("text"))
    mentions = materialize(
        keyed.where("text is not null").select("_text_key", "text").mapInPandas(_mentions, "text_key long, kind string, value string"),
        f"{folder}/mentions",
    )
    redrawn = _redrawn(mentions, key, folder)
    if redrawn.isEmpty():
        kind = "array<struct<kind: string, value: string, attempt: int>>"
        ready = keyed.withColumn("_redrawn", F.lit(None).cast(kind))
    else:
        fixes = (
            mentions.join(redrawn, ["kind", "value"]).groupBy(F.col("text_key").alias("_text_key"))
            .agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("_redrawn"))
        )
        ready = keyed.join(fixes, "_text_key", "left")
    # Only texts visit Python; all other columns stay as they are.
    new = ready.withColumn("_new", _replaced(key)("text", "_redrawn"))
    return new.withColumns({"text": F.col("_new.text"), "n_entities": F.col("_new.n_entities")}).select(*keyed.drop("_text_key").columns, "n_entities")
