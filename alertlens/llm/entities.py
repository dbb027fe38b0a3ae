"""Find personal data and secrets in text, and draw replacements of the same form."""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from alertlens.llm.given_names import GENDERS

#: Syllables by script from which surnames are made up: how they start, go on and end.
SYLLABLES = {
    "latin": (
        "Al Ash Bar Beck Bel Black Bran Bur Cal Car Chap Cor Dal Del Dor Ed Fair Fal Far Fen Gar Gil Grim Hal Har Hart Haw Hol "
        "Kel Kir Lam Lan Lin Lock Mar Mel Mer Mor Nor Pal Per Pres Rad Ral Red Ros Sal San Sel Shel Stan Sun Tal Thorn Til Tor "
        "Val Var Wal War Wes Whit Win",
        "a al an ar e el en er i il in ing o ol on or",
        "bach berg bert bourne bridge burn bury by cott croft dale den don field ford gate ham hart hurst land leigh ley low "
        "man mann mond more mount ner ridge rick sen shaw sley smith son stead stein stone ston ter thorpe ton vale well wick "
        "win wood worth",
    ),
    "cyrillic": (
        "Бар Бел Бор Вет Вор Гал Глад Гор Дан Дер Жар Зим Кал Кар Ков Кол Кор Лаз Лис Лоб Мал Мар Мед Мил Мор Наз Ник Пав Пет "
        "Пол Руд Сав Сам Сел Сид Сок Тар Тих Фад Хар Чер Шел",
        "а ал ан ар е ел ен ер и ил ин о ол он ор у",
        "баев бинов воров даков динов дьев ков лев ликов мин мов ников нин нов пов пин ранов ров рин савин син сков сов тин тов хин хов шин",
    ),
    "greek": (
        "Αγγ Αθαν Αλεξ Ανδρ Αργ Βασ Γαλ Γερ Δαμ Δημ Διαμ Ελευθ Ζαχ Ηλ Θεοδ Καλ Καρ Κων Λαμπρ Μαν Μαρ Μιχ Νικ Ξεν Οικ Παπ Πετρ "
        "Σαρ Σπ Σταμ Στεφ Τριαντ Φιλ Χατζ Χρ",
        "α αλ αν αρ ε ελ εν ερ ι ιλ ιν ο ολ ον ορ",
        "γιάννης δάκης δόπουλος κάκης κίδης κόπουλος λάκης λίδης λόπουλος μάκης μανίδης μόπουλος νάκης νίδης νόπουλος ράκης ρίδης ρόπουλος τάκης τίδης τόπουλος",
    ),
}
PARTS = {script: [part.split() for part in parts] for script, parts in SYLLABLES.items()}
#: Given names by which people are found, and the gender that they tell.
GENDER = GENDERS


def script_of(word: str) -> str:
    code = ord(word[0])
    return "cyrillic" if 0x400 <= code < 0x530 else "greek" if 0x370 <= code < 0x400 else "latin"


#: The same names by script and gender, from which surrogates are drawn.
GIVEN: dict[tuple[str, str], list[str]] = {}
for _name, _gender in sorted(GENDER.items()):
    GIVEN.setdefault((script_of(_name), _gender), []).append(_name)
#: Forms of address and the gender that they tell.
TITLES = {
    "female": "Mrs Ms Miss Madam Frau Mme Madame Mlle Señora Señorita Sra Госпожа Κυρία",
    "male": "Mr Sir Herr Monsieur Señor Sr Господин Κύριος",
    "": "Dr Prof Professor Doctor",
}
TITLE_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles.split()}

UPPER = string.ascii_uppercase + "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xDF), *range(0x386, 0x3AC), *range(0x400, 0x430)]))
WORD = rf"[{UPPER}][^\W\d_]+(?:[-'][{UPPER}][^\W\d_]+)?"
INITIAL = rf"[{UPPER}]\.[ ]"

VALUES = re.compile(
    r"""
    (?<![\w.+%-])(?P<email>[\w+%-][\w.+%-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,6}\.[A-Za-z]{2,24})(?![\w-])
    | (?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\w)
    | (?<![\w.-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])
    | (?<![\w.-])(?P<card>\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?![\w-])
    | (?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\)[ ]?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?![\w-])
    | (?<!\w)(?P<key>(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9_-]{20,}|(?=[0-9]*[a-f])[0-9a-f]{32,}|(?=[0-9]*[A-F])[0-9A-F]{32,})(?!\w)
    """,
    re.X,
)
#: What stands before a card's number, even a mistyped one.
CARD_NAME = re.compile(r"(?<![^\W_])(?:card|visa|mastercard|amex|carte|karte|kreditkarte|tarjeta|карта|карты|κάρτα)\b", re.I)
KINDS = ("email", "ip", "ssn", "card", "phone", "key")
#: What stands before the sign between a secret's name and its value.
SECRET_NAME = re.compile(r"""(?<!\w)(?:password|passwd|pwd|secret|token|api[_-]?key)["']?[ ]?\Z""", re.I)
#: A named secret runs to its closing quote or else to white space, as any mark may be part of it.
SECRET = re.compile(r"""[=:][ ]?(?:"(?P<double>[^"\n]{6,})"|'(?P<single>[^'\n]{6,})'|["']?(?P<bare>\S{6,}))""")
#: Marks after a secret without quotes that are taken as the sentence's.
AFTER_SECRET = "\"'.,:;!?)]}&<>$%*#"
PEOPLE = re.compile(
    rf"(?<!\w)(?:(?P<title>{'|'.join(TITLE_GENDER)})\.?[ ](?P<first>{WORD})(?:[ ](?:{INITIAL})?(?P<last>{WORD}))?"
    rf"|(?P<given>[{UPPER}][^\W\d_]+)[ ](?:{INITIAL})?(?P<surname>{WORD}))(?!\w)"
)


#: What every value has inside, and how far before it a value may start.
SIGN = re.compile(r"[\d@]|AKIA|ASIA|gh[pousr]_|sk-")
ASSIGNED = re.compile("[=:]")
SPACE = re.compile(r"\s")
REACH = 80
#: A capitalised word before another one: where a person may be named.
CAPITALS = re.compile(rf"(?<!\w)([{UPPER}][^\W\d_]*)\.?[ ](?=[{UPPER}])")


class Entity(NamedTuple):
    """One mention; mentions with the same kind and value are the same entity."""

    start: int
    end: int
    kind: str
    value: str


def _value(kind: str, text: str) -> str:
    """A mention without what may differ between mentions of one entity."""
    if kind in ("phone", "card", "ssn"):
        return re.sub(r"\D", "", text)
    return text.lower() if kind == "email" else text


def _surname(word: str, gender: str) -> tuple[str, str]:
    """Kind and value of a surname; the feminine ending of a Cyrillic one isn't part of the value."""
    if script_of(word) == "cyrillic" and re.search("(?:ов|ев|ин)а$", word):
        return "surname", word[:-1]
    return "surname", word


def _value_matches(text: str) -> Iterator[re.Match]:
    """Matches of VALUES, which is slow and so only runs near the signs of a value."""
    at = 0
    while sign := SIGN.search(text, at):
        start = max(at, sign.start() - REACH)
        while sign:
            space = SPACE.search(text, sign.end() + REACH)
            at = space.start() if space else len(text)
            sign = SIGN.search(text, max(sign.end(), at - REACH), at)
        yield from VALUES.finditer(text, start, at)


def _secrets(text: str) -> Iterator[Entity]:
    """Values that follow a word for a secret."""
    at = 0
    for sign in ASSIGNED.finditer(text):
        if sign.start() < at or not SECRET_NAME.search(text[max(0, sign.start() - 16) : sign.start()]):
            continue
        if match := SECRET.match(text, sign.start()):
            start, at = match.span(match.lastgroup)
            value = text[start:at]
            if match.lastgroup == "bare":
                value = value.rstrip(AFTER_SECRET)
            yield Entity(start, start + len(value), "key", value)


def find_entities(text: str) -> list[Entity]:
    """All mentions in order, without overlaps.

    A person's surname or given name is also found where it stands alone later
    or earlier in the text, provided that the person is named once with a title
    or a known given name. A word that is both counts as a surname where alone.
    """
    found = []
    for match in _value_matches(text):
        kind = next(kind for kind in KINDS if match[kind])
        if kind == "card" and luhn_total(_value(kind, match[kind])) % 10 and not CARD_NAME.search(text[max(0, match.start() - 24) : match.start()]):
            continue  # any other number of as many digits
        found.append(Entity(*match.span(kind), kind, _value(kind, match[kind])))
    found += _secrets(text)
    surnames, givens = {}, {}
    for place in CAPITALS.finditer(text):
        if place[1] not in GENDER and place[1] not in TITLE_GENDER:
            continue
        match = PEOPLE.match(text, place.start())
        if not match:
            continue
        gender = GENDER.get(match["given"] or match["first"], "") or TITLE_GENDER.get(match["title"], "")
        given, last = ("given", "surname") if match["given"] else ("first", "last")
        if match["title"] and not match["last"] and match["first"] not in GENDER:
            given, last = None, "first"
        if given and match[given] and match[given] not in TITLE_GENDER:
            entity = Entity(*match.span(given), f"given {gender}".strip(), match[given])
            found.append(entity)
            givens.setdefault(entity.value, (entity.kind, entity.value))
        if match[last] and match[last] not in TITLE_GENDER:
            surnames[match[last]] = _surname(match[last], gender)
    if names := givens | surnames:
        # Longer names first: one may start another, as in Smith-Jones.
        for match in re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?!\w)", text):
            found.append(Entity(*match.span(), *names[match[0]]))
    kept: list[Entity] = []
    for entity in sorted(found, key=lambda e: (e.start, -e.end)):
        if entity.end > entity.start and (not kept or entity.start >= kept[-1].end):
            kept.append(entity)
    return kept


class Draws:
    """A stream of choices that a secret key, an entity and the attempt determine."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        seed = b"\0".join([key, kind.encode(), str(attempt).encode(), value.encode()])
        self.state = int.from_bytes(hashlib.shake_256(seed).digest(32 + 2 * len(value)), "big")

    def pick(self, options):
        self.state, at = divmod(self.state, len(options))
        return options[at]

    def like(self, text: str) -> str:
        """Text of the same form: digits, lower and upper case stay in their places."""
        small = "0123456789abcdef" if re.fullmatch(r"(?=.*\d)(?=.*[a-f])[0-9a-f]+", text) else None
        return "".join(
            self.pick(small)
            if small
            else self.pick(string.digits)
            if c.isdigit()
            else self.pick(string.ascii_uppercase if c.isupper() else string.ascii_lowercase)
            if c.isalpha()
            else c
            for c in text
        )


def luhn_total(digits: str) -> int:
    odd, even = digits[-1::-2], digits[-2::-2]
    return sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)


def draw_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of an entity's value at the given attempt.

    Later attempts give other values. Should a form be so small that many
    attempts fail, the replacement grows, so that a free one always exists:
    a surname by a syllable, a given name by a second one.
    """
    draws, more = Draws(key, kind, value, attempt), attempt // 32
    if kind == "surname":
        first, middle, last = PARTS[script_of(value)]
        return "".join([draws.pick(first), *(draws.pick(middle) for _ in range(1 + attempt // 8)), draws.pick(last)])
    if kind.startswith("given"):
        script, gender = script_of(value), kind.removeprefix("given").strip()
        names = GIVEN[script, gender] if gender else GIVEN[script, "female"] + GIVEN[script, "male"]
        return "-".join(draws.pick(names) for _ in range(1 + attempt // 8))
    if kind == "email":
        local, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{draws.like(local + 'a' * more)}@{Draws(key, 'domain', host, 0).like(host)}.{top}"
    if kind == "ip":
        return ".".join(str(1 + draws.pick(range(254))) for _ in range(4 + more))
    if kind == "card":
        body = value[0] + draws.like(value[1:-1] + "0" * more)
        check = str(-luhn_total(body + "0") % 10)
        return body + (check if luhn_total(value) % 10 == 0 else draws.pick(string.digits.replace(check, "")))
    if kind == "phone":
        kept = len(value) - 10 if len(value) > 10 else 0
        return value[:kept] + draws.pick("23456789") + draws.like(value[kept + 1 :] + "0" * more)
    prefix = re.match("AKIA|ASIA|gh[pousr]_|sk-|", value)[0]
    return prefix + draws.like(value[len(prefix) :] + "0" * more)


def laid_out(mention: str, kind: str, surrogate: str) -> str:
    """A surrogate in the form of one mention: its separators, case or feminine ending."""
    if kind in ("phone", "card", "ssn"):
        digits = iter(surrogate)
        text = "".join(next(digits) if c.isdigit() else c for c in mention)
        return text + "".join(digits)
    if kind == "email" and mention.isupper():
        return surrogate.upper()
    if kind == "surname" and script_of(mention) == "cyrillic" and re.search("(?:ов|ев|ин)а$", mention):
        return "-".join(f"{part}а" for part in surrogate.split("-"))
    return surrogate
