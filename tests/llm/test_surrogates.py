"""Surrogates on personal data made up for the test."""

import re
import time

from linestats.llm.surrogates import find_entities, replace_personal_data, surrogate, traded

TEXTS = [
    "Write to ann.lee7@mail.example.com or Ann.Lee7@mail.example.com today",
    "call +1 (269) 555-3296 or +1 269 555 3296, card 4111 1111 1111 1111.",
    "host 192.0.2.17 and 10.0.0.1, version 1.2.3, year 2024, 12 of 345",
    "Frau Petra Klein met Mr. Brown and Госпожа Анна Иванова; MR is no title; Mr. Brown left",
    "nothing here",
    "",
    None,
]


def test_form_coreference_and_clean_texts(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 1), (50, "x " * 100_000 + TEXTS[0], 1)]
    got = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string, n_replaced int"), "k")
    by = {r.doc_id: r for r in got.collect()}
    assert got.count() == len(rows)
    assert [by[i].n_replaced for i in range(7)] == [2, 3, 2, 4, 0, 0, 0]
    assert [by[i].text for i in (4, 5, 6)] == TEXTS[4:]
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", t)))
    assert all(shape(by[i].text) == shape(TEXTS[i]) and by[i].text != TEXTS[i] for i in range(3))
    first, second = re.findall(r"\S+@\S+", by[0].text)
    assert first == second.lower() and by[50].text.endswith(by[0].text)
    phones = re.findall(r"\+[\d ()-]+\d", by[1].text)
    assert re.sub(r"\D", "", phones[0]) == re.sub(r"\D", "", phones[1])
    names = re.findall(r"Mr\. (\w+)", by[3].text)
    assert names[0] == names[1] != "Brown" and re.search("Госпожа [А-Я][а-я]+ [А-Я][а-я]+;", by[3].text)


def test_surrogates_stay_distinct(spark):
    texts = [(i, f"host 1.2.3.{i}") for i in range(1, 10)] + [(i, f"host 7.1.{i // 9 + 1}.{i % 9 + 1}") for i in range(10, 80)]
    got = [r.text for r in replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "k").collect()]
    assert len(set(got)) == len(texts) and not set(got) & {t for _, t in texts}
    assert all(len(find_entities(t)) == 1 for t in got)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert replace_personal_data(empty, "k").count() == 0


def test_full_forms_and_many_names():
    """Every value of a short form gets another one; surnames never run out."""
    real = [f"{a}.{b}.{c}.7" for a in range(10) for b in range(10) for c in range(10)]
    new = [traded(b"k", "address", a) for a in real]
    assert len(set(new)) == len(real) and all(a != b and len(a) == len(b) for a, b in zip(real, new))
    mails = [f"{chr(97 + i)}@{chr(97 + j)}.de" for i in range(26) for j in range(26)]
    assert sorted(traded(b"k", "email", m) for m in mails) == sorted(mails)
    assert len(surrogate(b"k", "family", "smith", 30)) > len(surrogate(b"k", "family", "smith", 0))


def test_most_values_of_a_form_in_use(spark):
    texts = [(i, f"mail {chr(97 + i % 26)}@{chr(97 + i // 26)}.de") for i in range(600)]
    got = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "k").collect()}
    assert len(set(got.values())) == 600 and all(got[i] != t for i, t in texts)


def test_whole_names_and_later_mentions(spark):
    """People and numbers are made up."""
    texts = [
        "Mr. John Paul Smith rang. Smith's wife and John Smith agreed; Mr Smith left",
        "Mrs. O'Brien, Ms. Anna Lee-Jones and Herr Dr. J. van Berg",
        "269-555-3296 or 0171 5553296, not 2024-01-02",
    ]
    got = replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()
    assert [r.n_replaced for r in got] == [4, 3, 2]
    one = re.fullmatch(r"Mr\. (\w+) (\w+) (\w+) rang\. (\w+)'s wife and (\w+) (\w+) agreed; Mr (\w+) left", got[0].text).groups()
    assert one[2] == one[3] == one[5] == one[6] and one[0] == one[4] and not {"John", "Paul", "Smith"} & set(one)
    assert not re.search("Brien|Anna|Lee|Jones|Berg", got[1].text) and " van " in got[1].text
    assert "269-555" not in got[2].text and "5553296" not in got[2].text and got[2].text.endswith("not 2024-01-02")


def test_very_long_texts_take_linear_time():
    """Addresses are made up."""
    start = time.monotonic()
    assert find_entities("a" * 1_000_000 + " @ x@y.de")[0][:3] == (1_000_003, 1_000_009, "email")
    assert len(find_entities("me@example.org " * 50_000)) == 50_000
    assert time.monotonic() - start < 20
