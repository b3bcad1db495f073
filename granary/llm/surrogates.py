"""Surrogates for personal data: every entity gets a keyed replacement of its own type and form.

A surrogate is the entity enciphered within its form: digits stay digits, vowels
and consonants stay so in their script, and first names move within the list of
their gender and script.  For one key this is one-to-one, so different entities
keep different surrogates and the same entity has the same one in every
document, with no table of entities to keep or to share between tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv4Address

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.decontamination import ORDINARY
from granary.llm.text_arrays import text_list

# Common first names by script and gender.
FIRST_NAMES = (
    "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Anthony Mark Paul Steven Andrew Peter Hans Pierre Carlos".split(),
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Sandra Ashley Emily Donna Michelle Laura Anna Marie Sofia".split(),
    "Александр Дмитрий Максим Сергей Андрей Алексей Иван Михаил Николай Владимир Павел".split(),
    "Анна Мария Елена Ольга Наталья Екатерина Татьяна Ирина Светлана Юлия Дарья".split(),
    (
        "Aaron Abdul Abdullah Adam Adrian Ahmed Alan Albert Alejandro Alex Alexander Alfred Ali Amir Andreas Andrei Antoine Antonio Arjun Arthur Benjamin Bernard "
        "Brandon Brian Bruce Bryan Carl Christian Christopher Claude Craig Dennis Diego Dieter Dmitri Donald Douglas Dylan Edward Emmanuel Enrique Eric Ethan "
        "Eugene Felix Fernando Francesco Francisco François Frederick Friedrich Gabriel Gary George Gerald Giovanni Giuseppe Gregory Günter Harold Harry Hassan "
        "Heinrich Henri Henry Hiroshi Howard Hussein Ibrahim Igor Isaac Ivan Jack Jacob Jacques Jason Javier Jeffrey Jeremy Jerry Jesus Joe Johannes Jonathan Jorge "
        "José Joshua Juan Julian Justin Jürgen Kenji Kenneth Kevin Khalid Klaus Kyle Larry Lars Lawrence Leon Liam Logan Louis Luca Lucas Luis Lukas Manuel Marco "
        "Marcus Mario Martin Matteo Maximilian Miguel Mohamed Mohammad Mohammed Muhammad Mustafa Nathan Nicholas Nicolas Noah Oliver Omar Oscar Otto Pablo Patrick "
        "Pedro Philip Philippe Rafael Rahul Rajesh Ralph Ramon Raymond Ricardo Roberto Roger Ronald Roy Russell Ryan Samuel Sanjay Scott Sean Sebastian Sergei "
        "Simon Stefan Stephen Steve Takashi Terry Theodore Timothy Tom Tyler Victor Vijay Vincent Vladimir Walter Wayne Wei Werner Wolfgang Yusuf Zachary"
    ).split(),
    (
        "Abigail Adriana Agnes Aisha Alexandra Alice Alicia Amanda Amelia Amina Amy Ana Andrea Angela Anita Anne Annette Antonia Ava Beatrice Bettina Beverly Brenda "
        "Brigitte Camille Carla Carmen Carol Caroline Carolyn Catherine Charlotte Cheryl Chloe Christina Christine Claire Clara Claudia Cynthia Danielle Deborah "
        "Debra Denise Diana Diane Doris Dorothy Elena Eleanor Elisabeth Ella Ellen Emma Erika Esther Evelyn Fatima Fiona Frances Françoise Gabriela Gloria Greta "
        "Hannah Heather Heidi Helen Helena Ines Ingrid Irene Isabel Isabella Jacqueline Jane Janet Janice Jasmine Jean Joan Joyce Judith Judy Julia Julie Katharina "
        "Katherine Kathleen Kathryn Kelly Kimberly Laila Lauren Layla Leila Lena Leonie Louise Lucia Lucy Madison Manon Margaret Maria Mariam Martha Martina Megan "
        "Melissa Mia Monica Monika Nadia Natalia Natalie Nicole Nina Nora Olga Olivia Pamela Paula Petra Priya Rachel Rebecca Renate Rosa Samantha Sara Sharon Shirley "
        "Silvia Simone Sophia Sophie Stephanie Svetlana Sylvie Teresa Theresa Ursula Valentina Vanessa Victoria Wanda Wendy Yasmin Yuki Yvonne Zainab Zoe"
    ).split(),
    "Артём Антон Борис Вадим Валерий Василий Виктор Виталий Георгий Григорий Денис Евгений Егор Игорь Илья Кирилл Константин Никита Олег Пётр Роман Юрий".split(),
    "Алина Алла Анастасия Валентина Вера Вероника Виктория Галина Евгения Ксения Лариса Людмила Марина Надежда Нина Оксана Полина София Тамара".split(),
)
# Characters that replace each other.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ")
KNOWN = dict.fromkeys(name for names in FIRST_NAMES for name in names)
# By first letter, which keeps the search fast.
FIRST = "|".join(f"{letter}(?:{'|'.join(f'{n[1:]}|{n[1:].upper()}' for n in KNOWN if n[0] == letter)})" for letter in sorted({n[0] for n in KNOWN}))
CAPITAL = "[A-ZÀ-ÖØ-ÞА-ЯЁ]"
ENTITIES = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<card>(?<![\w.+-])\d{4}(?:[ -]?\d{4}){3}(?:[ -]\d{3})?(?!\w))"
    r"|(?P<digits>(?<![\w.+-])(?:\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w))"
    r"|(?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?!\w)|(?<![\w.])\+\d(?:[ ().-]{0,2}\d){7,14}(?!\w))"
    rf"|(?P<name>\b(?:{FIRST})\b(?: [^\W\d_]\.)?(?:[ -]{CAPITAL}[^\W\d_]*){{0,3}})"
)
WORD = re.compile(r"[^\W\d_]+")
CAPITALISED = rf"(?:{CAPITAL}[^\W\d_]+(?:[ -]{CAPITAL}[^\W\d_]+){{0,2}})"
# Names that their surroundings tell: after a title, an introduction or a closing formula.
TITLED = re.compile(rf"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señora?)\b\.? ({CAPITALISED})")
INTRODUCED = re.compile(rf"\b(?:[Mm]y name is|[Mm]ein Name ist|[Jj]e m'appelle|[Mm]e llamo|[Мм]еня зовут) ({CAPITALISED})")
SIGNED = re.compile(rf"\b(?:[Rr]egards|[Ss]incerely|[Yy]ours truly|Grüßen|[Cc]ordialement|[Ss]aludos|[Сс] уважением),?\s*\n\s*({CAPITALISED})")


def check_sum(number: str) -> int:
    """How far the last digit of a card number is from the one that fits the others (Luhn)."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10


def has_check_digit(number: str) -> bool:
    return check_sum(number) == 0


def permute(number: int, size: int, key: bytes, form: str) -> int:
    """A keyed one-to-one mapping of the numbers below ``size``: a Feistel network, walked until it lands below ``size``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for turn in range(8):
            mixed = blake2b(f"{form}|{turn}|{right}".encode(), key=key, digest_size=64).digest()
            left, right = right, left ^ (int.from_bytes(mixed * (half // 512 + 1), "big") & mask)
        number = left << half | right
        if number < size:
            return number


def encipher(text: str, key: bytes, kind: str) -> str:
    """Replace each character by one of its alphabet, one-to-one among texts of the same form; case and other signs stay."""
    alphabets = [next((a for a in ALPHABETS if c.lower() in a), None) for c in text]
    number, size = 0, 1
    for c, a in zip(text, alphabets):
        if a:
            number, size = number * len(a) + a.index(c.lower()), size * len(a)
    if size == 1:
        return text
    form = kind + "".join(str(ALPHABETS.index(a)) if a else c for c, a in zip(text, alphabets))
    number = permute(number, size, key, form)
    out = []
    for c, a in zip(reversed(text), reversed(alphabets)):
        if a:
            number, k = divmod(number, len(a))
            c = a[k].upper() if c.isupper() else a[k]
        out.append(c)
    return "".join(reversed(out))


def surrogate(kind: str, entity: str, key: bytes) -> str:
    """The replacement of one entity: an address, a number, a known first name or a surname."""
    if kind in ("phone", "card"):  # the same number in another form stays the same number
        number = "".join(c for c in entity if c.isdigit())
        if kind == "card":  # a valid check digit stays valid, a wrong one as wrong as it was
            body = encipher(number[:-1], key, kind)
            digits = iter(body + str((check_sum(number) - check_sum(f"{body}0")) % 10))
        else:
            digits = iter(encipher(number, key, kind))
        return "".join(next(digits) if c.isdigit() else c for c in entity)
    if kind == "ip":
        own = IPv4Address(int.from_bytes(bytes(map(int, entity.split("."))), "big"))
        other = IPv4Address(permute(int(own), 1 << 32, key, kind))
        while other.is_global != own.is_global:  # public addresses stay public
            other = IPv4Address(permute(int(other), 1 << 32, key, kind))
        return str(other)
    if kind == "email":
        name, _, top = entity.lower().rpartition(".")
        return f"{encipher(name, key, kind)}.{top}"
    if kind == "surname":
        return encipher(entity, key, kind)
    if entity not in KNOWN:  # in capitals
        return surrogate(kind, next(n for n in KNOWN if n.upper() == entity), key).upper()
    names = next(n for n in FIRST_NAMES if entity in n)
    circle = name_circle(names[0], key)
    return circle[(circle.index(entity) + 1) % len(circle)]


@lru_cache(1000)
def name_circle(first: str, key: bytes) -> list[str]:
    """The list that begins with ``first`` in a keyed order; the next name there replaces each, so none stays itself."""
    names = next(n for n in FIRST_NAMES if n[0] == first)
    return sorted(names, key=lambda n: blake2b(n.encode(), key=key).digest())


def replacer(key: bytes) -> Callable[[str], tuple[str, dict[str, int]]]:
    """A function that replaces all entities of a text and counts them by kind."""
    known = lru_cache(100_000)(lambda kind, entity: surrogate(kind, entity, key))

    def replace(text: str) -> tuple[str, dict[str, int]]:
        counts: dict[str, int] = {}
        found = [m for m in ENTITIES.finditer(text) if m.lastgroup != "digits" or has_check_digit(m[0])]
        surnames: set[str] = set()
        for match in found:
            if match.lastgroup == "name":
                for word in WORD.findall(match[0])[1:]:  # middle names, double names and surnames, up to the first ordinary word
                    if len(word) > 1 and (not word[0].isupper() or word.lower() in ORDINARY):
                        break
                    if len(word) > 1 and word.capitalize() not in KNOWN:
                        surnames.add(word.capitalize())
        if surnames:  # "Mark The" has no surname if "the" is a word of the text
            surnames -= {w.capitalize() for w in WORD.findall(text) if w.islower()}
        for told in (TITLED, INTRODUCED, SIGNED):
            for match in told.finditer(text):
                words = WORD.findall(match[1])
                if words[0].lower() in ORDINARY:  # "Kind regards, The Team"
                    continue
                names = [w for w in words if told is TITLED or not re.search(rf"\b{w.lower()}\b", text)]
                if names and names[0] not in KNOWN:
                    counts["name"] = counts.get("name", 0) + 1
                surnames.update(w.capitalize() for w in names if w.capitalize() not in KNOWN)

        def later(match: re.Match) -> str:
            word = match[0]
            if word[0].isupper() and word.capitalize() in surnames:
                return known("surname", word)
            return known("name", word) if word in KNOWN else word

        parts, at = [], 0
        for match in found:
            kind, entity = "card" if match.lastgroup == "digits" else match.lastgroup, match[0]
            counts[kind] = counts.get(kind, 0) + 1
            between = text[at : match.start()]
            parts.append(WORD.sub(later, between) if surnames else between)
            if kind == "name":
                first = WORD.match(entity)[0]
                parts += [known(kind, first), WORD.sub(later, entity[len(first) :])]
            else:
                parts.append(known(kind, entity))
            at = match.end()
        parts.append(WORD.sub(later, text[at:]) if surnames else text[at:])
        return "".join(parts), counts

    return replace


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's text with surrogates for email and IP addresses, card and phone numbers, and names.

    Names are known first names, with the middle names and surnames that follow, and names after a
    title, an introduction or a closing formula; surnames are replaced wherever
    else they stand in the text, too.  Returns the id,
    ``text`` and ``entities`` (number by kind).  A null text stays null and has
    no entities; repeated rows and null ids stay; other columns are not read.
    Keep the key secret: whoever has it can undo the replacement.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = replacer(secret)
        for batch in batches:
            done = [replace(t) for t in text_list(batch.column(1))]
            texts = pa.array([None if t is None else d[0] for t, d in zip(batch.column(1).to_pylist(), done)], pa.string())
            counts = pa.array([list(d[1].items()) for d in done], pa.map_(pa.string(), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, counts], ["id", "text", "entities"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, text string, entities map<string,int>").withColumnRenamed("id", id_col)
