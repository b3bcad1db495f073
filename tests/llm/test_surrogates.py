import random
import re
from ipaddress import IPv4Address

from granary.llm.surrogates import FIRST_NAMES, encipher, has_check_digit, permute, replace_personal_data, replacer, surrogate

KEY = b"made-up key"


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 257, 1000):
        assert sorted(permute(i, size, KEY, "x") for i in range(size)) == list(range(size))
    assert len({encipher(f"{i:04}", KEY, "n") for i in range(10_000)}) == 10_000


def test_surrogates_keep_type_and_form():
    # Made-up entities.
    assert re.fullmatch(r"\+\d \(\d{3}\) \d{3}-\d{4}", surrogate("phone", "+1 (980) 555-6268", KEY))
    assert re.fullmatch(r"[a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com", surrogate("email", "une.92@mail6.example.com", KEY))
    assert all(0 <= int(x) < 256 for x in surrogate("ip", "64.147.79.24", KEY).split("."))
    assert surrogate("card", "1234 5678 9012 3456", KEY).replace(" ", "") == surrogate("card", "1234567890123456", KEY)
    assert surrogate("email", "A.b@C.org", KEY) == surrogate("email", "a.B@c.org", KEY)
    assert surrogate("name", "Мария", KEY) in "Анна Мария Елена Ольга Наталья Екатерина Татьяна Ирина Светлана Юлия Дарья".split()


def test_no_first_name_stays_itself():
    for key in (b"made-up key", b"another one", b"a third"):
        for names in FIRST_NAMES:
            new = [surrogate("name", n, key) for n in names]
            assert sorted(new) == sorted(names) and not any(a == b for a, b in zip(names, new))


def test_later_mentions_of_a_surname_keep_their_person():
    # Made-up people.
    replace = replacer(KEY)
    got, counts = replace("Anna Schmidt called. Schmidt waited for the bus, and Mark The went home. Smithson saw Anna.")
    surname = surrogate("surname", "Schmidt", KEY)
    first = surrogate("name", "Anna", KEY)
    assert got.startswith(f"{first} {surname} called. {surname} waited for the bus, and {surrogate('name', 'Mark', KEY)} The went")
    assert got.endswith(f"home. Smithson saw {first}.") and counts == {"name": 3}


def test_names_told_by_their_surroundings():
    # Made-up people.
    replace = replacer(KEY)
    for text in ("Emma Stone and Mohammed Khan came.", "We met Dr. Okonkwo. Okonkwo smiled.", "Hello, my name is Xiulan Zhao.", "See you.\nKind regards,\nThandi Mbeki"):
        got, counts = replace(text)
        assert counts["name"] >= 1 and not re.search("Emma|Stone|Mohammed|Khan|Okonkwo|Xiulan|Zhao|Thandi|Mbeki", got), got
    assert replace("Kind regards,\nThe Team. The team is here.") == ("Kind regards,\nThe Team. The team is here.", {})


def test_grouped_phone_numbers_and_cards_of_other_lengths():
    # Made-up numbers; the cards are public test numbers.
    replace = replacer(KEY)
    for kind, number in (("phone", "+33 6 12 34 56 78"), ("phone", "555.123.4567"), ("phone", "+44 (20) 7946 0958"), ("card", "378282246310005"), ("card", "3782 822463 10005"), ("card", "4222222222222")):
        got, counts = replace(f"It is {number}, yes.")
        assert counts == {kind: 1} and number not in got and re.sub(r"\d", "0", got) == re.sub(r"\d", "0", f"It is {number}, yes.")
    assert replace("Item 378282246310006.") == ("Item 378282246310006.", {})


def test_documents(spark):
    # Made-up personal data.
    text = "Mail une.92@mail6.example.com or +1 (980) 555-6268, from 64.147.79.24 with 4751916961102597. Mary Smith said so; version 1.2.3, id 123456789012345678901."
    rows = [(1, text, "k"), (2, "again une.92@mail6.example.com", "k"), (3, None, "k"), (None, "", "k"), (2, "again une.92@mail6.example.com", "k")]
    got = replace_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, entities string"), "a key").collect()
    assert len(got) == 5
    by_id = {r.doc_id: r for r in got}
    first = by_id[1]
    assert first.entities == {"email": 1, "phone": 1, "ip": 1, "card": 1, "name": 1}
    assert not any(x in first.text for x in ("une.92", "555-6268", "64.147.79.24", "4751916961102597", "Smith"))
    assert first.text.endswith("said so; version 1.2.3, id 123456789012345678901.")
    assert by_id[2].text.split()[1] in first.text
    assert (by_id[3].text, by_id[3].entities, by_id[None].text) == (None, {}, "")
    assert replace_personal_data(spark.createDataFrame([], "doc_id bigint, text string"), "a key").count() == 0


def test_whole_names_and_valid_numbers():
    replace = replacer(b"k")
    # Made-up sentences with names of several parts.
    for text, gone in [
        ("We met John Fitzgerald Kennedy there. Kennedy left.", "John Fitzgerald Kennedy"), ("We met John F. Kennedy there.", "John Kennedy"),
        ("Then Mary Smith-Jones said so.", "Mary Smith Jones"), ("then JOHN SMITH said so", "JOHN SMITH"), ("Mary Smith came. SMITH!", "Mary Smith SMITH"),
    ]:
        changed = replace(text)[0]
        assert not set(gone.split()) & set(re.findall(r"\w+", changed)), changed
        assert len(changed) - len(text) < 12 and changed.split()[-1].islower() == text.split()[-1].islower()
    rng = random.Random(1)
    cards = {"".join(rng.choices("0123456789", k=16)) for _ in range(500)}
    found = {c: surrogate("card", c, b"k") for c in cards}
    assert len(set(found.values())) == len(cards) and all(has_check_digit(c) == has_check_digit(f) for c, f in found.items())
    addresses = {str(IPv4Address(rng.randrange(1 << 32))) for _ in range(300)} | {"10.0.0.1", "192.168.1.1"}
    found = {a: surrogate("ip", a, b"k") for a in addresses}
    assert len(set(found.values())) == len(addresses) and all(IPv4Address(a).is_global == IPv4Address(f).is_global for a, f in found.items())
