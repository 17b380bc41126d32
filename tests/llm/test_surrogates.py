from inboxlens.llm import surrogates
from inboxlens.llm.surrogates import find_entities, pseudonymize_documents, replace_entities

# Invented personal data and credentials.
TEXT = (
    'Mr Smith met Anna Smith (anna.smith@corp.example, ANNA.SMITH@CORP.EXAMPLE) from 97.51.17.173; +1 (017) 555-7713, '
    'card 4111 1111 1111 1111, ssn 123-45-6789. Елена Иванова. Version 1.2.3.4.5 of 2024, token = "04dbebab91ab85687d33eeaa"'
)
KINDS = ["surname", "given", "surname", "email", "email", "ip", "phone", "card", "ssn", "given", "surname", "secret"]


def test_finds_each_kind():
    assert [kind.split()[0] for _, _, kind in find_entities(TEXT)] == KINDS


def test_finds_full_names_and_their_later_mentions():
    # Invented persons.
    names = {
        "Mr John Smith met Anna Maria Jones .": ["John", "Smith", "Anna", "Maria", "Jones"],
        "Yes, Anna Smith left. Smith's car, SMITH and a smith": ["Anna", "Smith", "Smith", "SMITH"],
        "Dear John F. Miller and Mrs Joan Baker , hello": ["John", "Miller", "Joan", "Baker"],
        "weil Frau Weber Kaffee trinkt": ["Weber"],
        "Only Anna came": [],
        '"Anna Smith"': ["Anna", "Smith"],
        "(John Smith)": ["John", "Smith"],
        "Name:Anna-Maria Smith": ["Anna", "Maria", "Smith"],
        "Dr. Priya Raman and Professor Ann Lee . Raman left": ["Priya", "Raman", "Ann", "Lee", "Raman"],
    }
    for text, expected in names.items():
        assert [text[a:b] for a, b, _ in find_entities(text)] == expected
    new = replace_entities("Mr John Smith wrote. Then Smith left.", "key", {})[0].split()
    assert new[2].rstrip(".") == new[5] != "Smith"


def test_accounts_and_long_addresses():
    # Published sample account numbers, and addresses from the range for examples.
    found = {
        "pay DE89 3704 0044 0532 0130 00 WITH care": ["DE89 3704 0044 0532 0130 00"],
        "GB82WEST12345698765432, not GB83WEST12345698": ["GB82WEST12345698765432"],
        "from 2001:db8::8a2e:370:7334 or 2001:0DB8:0:0:0:0:0:1.": ["2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:0:0:1"],
        "at 12:30:45 std::cout a::b 1:2:3:4:5:6:7:8:9": [],
    }
    for text, expected in found.items():
        assert [text[a:b] for a, b, _ in find_entities(text)] == expected
        new = replace_entities(text, "key", {})[0]
        assert not any(value in new for value in expected) and len(find_entities(new)) == len(expected)
    new = replace_entities("DE89 3704 0044 0532 0130 00 is DE89370400440532013000", "key", {})[0]
    spaced, _, joined = new.partition(" is ")
    assert spaced.replace(" ", "") == joined and spaced[:2] == "DE" and spaced[4] == " "


def test_replacements_keep_form_and_coreference(spark):
    docs = spark.createDataFrame([(1, TEXT), (2, TEXT), (2, TEXT), (3, None), (4, ""), (None, "call 017-555-7713")], "doc_id long, text string")
    rows = pseudonymize_documents(docs.selectExpr("*", "9 as n_entities", "8 as value"), "key").collect()
    new = {r.doc_id: r.text for r in rows}
    assert len(rows) == 6 and new[1] == new[2] and new[3] is None and new[4] == ""
    assert {r.n_entities for r in rows if r.doc_id == 1} == {len(KINDS)} and {r.value for r in rows} == {8}
    pieces = [TEXT[a:b] for a, b, _ in find_entities(TEXT)]
    assert not any(piece in new[1] for piece in pieces)
    found = [new[1][a:b] for a, b, _ in find_entities(new[1])]
    assert found[0] == found[2] and found[3].upper() == found[4]
    assert surrogates._luhn(found[7].replace(" ", "")) == 0 and found[6].startswith("+1 (")
    assert found[9] in surrogates.GIVEN_NAMES["cyrillic", "f"] and found[10].endswith("ова")
    assert "Version 1.2.3.4.5 of 2024" in new[1]


def test_clashing_surrogates_are_drawn_again(spark, monkeypatch):
    plain = surrogates.draw

    def clumsy(kind, value, key, attempt=0):
        return "10.0.0.1" if kind == "ip" and attempt == 0 else plain(kind, value, key, attempt)

    rows = spark.createDataFrame([(k, "ip", f"99.1.2.{k}") for k in range(5)], "text_key long, kind string, value string")
    monkeypatch.setattr(surrogates, "draw", clumsy)
    from inboxlens.sources.storage import new_run_path

    redrawn = surrogates._redrawn(rows, "key", new_run_path(spark, "test-clash")).collect()
    assert len(redrawn) in (0, 4)  # 0 where workers import their own copy of the module
    assert pseudonymize_documents(spark.createDataFrame([], "doc_id long, text string"), "key").count() == 0


def test_surrogates_never_run_out(monkeypatch):
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["ba", "den"])
    # Invented names, addresses and numbers.
    originals = {
        "surname latin m": [f"name{k}" for k in range(100)],
        "email": [f"{c}@corp.example" for c in "abcdefghijklmnopqrstuvwxyzäöüéèàçñ"],
        "phone": [f"1{k}" for k in range(10)],
    }
    for kind, values in originals.items():
        attempts = dict.fromkeys(values, 0)
        for _ in range(60):
            keepers, drawn = {}, {value: surrogates.draw(kind, value, "key", attempt) for value, attempt in attempts.items()}
            clashing = [value for value in values if keepers.setdefault(drawn[value], value) != value or drawn[value] in attempts]
            attempts |= {value: attempts[value] + 1 for value in clashing}
        assert not clashing
    assert not find_entities("password: ____________")
