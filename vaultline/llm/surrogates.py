"""Personal data: every detected entity is replaced by a keyed surrogate of the same type and format.

A surrogate is made by a keyed permutation of all strings of the entity's
format, so an entity gets the same surrogate in every document (coreference),
two entities never share one (distinctness), and none keeps its own value.  No
table of entities is gathered.  Candidates that break a format's rules are
skipped by walking on along the permutation, which keeps it one-to-one.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters are exchanged within their own set, so a name stays readable in its script and case.
LETTER_SETS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789",
    "àâäáãéèêëíìîïóòôöõúùûü", "ÀÂÄÁÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜ", "çñß",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
]
HEX = "0123456789abcdef"
# Country calling codes of one and two digits; all others have three.
CALLING_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# First names by script and gender.
FIRST_NAMES = {kind: names.split() for kind, names in {
    "latin female": """
        Abigail Adele Agnes Aisha Alexandra Alice Alicia Amanda Amelia Amy Ana Andrea Angela Anita Anke Anna Anne Annette Antonia Astrid Audrey
        Ava Barbara Beatrice Beatriz Birgit Brenda Brigitte Camille Carla Carmen Carol Caroline Catherine Cecilia Chantal Charlotte Chloe Christina Christine
        Claire Clara Claudia Cristina Cynthia Deborah Denise Diana Donna Dorothy Elena Elisabeth Elise Elizabeth Ella Ellen Emily Emma Erika Esther Eva Evelyn
        Fatima Florence Francesca Franziska Gabriela Gabriele Gisela Gloria Greta Hannah Heather Heike Helen Helga Ingrid Irene Isabel Isabella Jacqueline Jana
        Jane Janet Jennifer Jessica Joan Johanna Josephine Joyce Judith Julia Julie Karen Karin Katharina Katherine Kathleen Kelly Kimberly Laura Lauren Lea Lena
        Leonie Linda Lisa Louise Lucia Lucy Luisa Madison Manon Margaret Margarita Maria Marie Marion Marta Martha Martina Mary Megan Melanie Melissa Mercedes
        Mia Michelle Monica Monika Nancy Natalie Nathalie Nicole Nina Nora Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Raquel Rebecca Renate Rosa Rosario
        Ruth Sabine Samantha Sandra Sara Sarah Sharon Silvia Simone Sofia Sonia Sophia Sophie Stefanie Stephanie Susan Susanne Sylvie Teresa Theresa Ursula Valerie
        Vanessa Veronica Victoria Virginia Yolanda Yvonne Zoe""",
    "latin male": """
        Aaron Adam Adrian Ahmed Alan Albert Alberto Alejandro Alexander Ali Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernard Bernd
        Brandon Brian Bruno Carlos Charles Christian Christopher Daniel David Dennis Diego Dieter Dominik Donald Douglas Edward Emil Enrique Eric Ethan Eduardo
        Fabian Felix Fernando Francisco Frank Franz Gary George Gerald Gerhard Gregory Guillaume Hans Harold Heinrich Helmut Henri Henry Hugo Ibrahim Ivan Jack
        Jacob Jacques James Jan Jason Javier Jean Jeffrey Jens Jeremy Joachim John Jonas Jonathan Jorge Jose Joseph Joshua Juan Julien Justin Karl Keith Kenneth
        Kevin Klaus Larry Laurent Lawrence Leon Liam Louis Luca Lucas Luis Lukas Manuel Marc Marcel Marco Marcus Mario Mark Markus Martin Matthew Matthias Max
        Michael Michel Miguel Mohamed Mohammed Nathan Nicholas Nicolas Noah Oliver Oscar Pablo Pascal Patrick Paul Pedro Peter Philip Philippe Pierre Rafael
        Ralph Raymond Richard Robert Roger Ronald Ryan Samuel Scott Sebastian Sergio Simon Stefan Stephen Steven Sven Theo Thomas Timothy Tobias Tyler Uwe
        Vincent Walter Werner William Wolfgang Zachary""",
    "cyrillic female": """
        Александра Алина Алла Анастасия Анна Валентина Вера Виктория Галина Дарья Евгения Екатерина Елена Елизавета Ирина Ксения Лариса Любовь
        Людмила Марина Мария Надежда Наталья Нина Оксана Ольга Полина Светлана София Тамара Татьяна Юлия""",
    "cyrillic male": """
        Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир Вячеслав Георгий Григорий Денис Дмитрий
        Евгений Иван Игорь Илья Кирилл Константин Максим Михаил Никита Николай Олег Павел Пётр Роман Сергей Станислав Степан Фёдор Юрий""",
}.items()}
_NAME_LIST = {name: names for names in FIRST_NAMES.values() for name in names}
_BY_LETTER = {name[0]: [n for n in sorted(_NAME_LIST, key=len, reverse=True) if n[0] == name[0]] for name in _NAME_LIST}
_LISTED = "(?:" + "|".join(f"{letter}(?:{'|'.join(n[1:] for n in names)})" for letter, names in _BY_LETTER.items()) + ")"
_CAPITALISED = r"[A-ZА-ЯЁÀ-Ý](?:\w|['’-](?=\w\w))*[a-zа-яёß-ÿ](?!\w)"
# Places and institutions are often named after people: "San Jose", "the Victoria Line".
_NO_PERSON_BEFORE = "".join(rf"(?<!\b{word} )" for word in "San Santa Saint St. The the Lake Mount Port Fort Cape".split())
_NO_PERSON_AFTER = (r"(?:Line|Institute|Institut|University|College|School|Hospital|Foundation|Museum|Library|Prize|Award|Street|Road|Avenue|Square|Station"
                    r"|Airport|Bridge|Park|Island|Falls|County|City|Stadium|Theatre|Cathedral|Church)(?!\w)")
_TITLE = (r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra)\.?|Miss|Sir|Herrn?|Frau|Monsieur|Madame|Señora?|Doña|[Гг]осподин|[Гг]оспожа) (?:(?:Dr|Prof)\. )*")
_INTRODUCTION = (r"(?:[Mm]y name is|[Ii]ch hei(?:ß|ss)e|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут) ")

PATTERNS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?i:(?<![a-z])(?:password|passwd|token|secret|api_?key))[\"']?\s*[=:]\s*[\"']?[A-Za-z0-9_/+-]{8,}",
    "token": r"(?<![\w-])(?:(?:sk|pk|rk)[-_]|gh[pousr]_|github_pat_|xox[abprs]-|AKIA)(?=[\w-]*\d)[A-Za-z0-9_-]{16,}",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ipv6": r"(?<![\w:.])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}(?![\w:])|(?<![\w:.])[0-9A-Fa-f]{3}[0-9A-Fa-f]::[0-9A-Fa-f]{1,4}(?![\w:])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}(?!\d)|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
             # National forms: ten digits in groups, or a leading 0 and 8 to 11 more digits that are no date.
             r"|(?<![\w.+-])\d{3}(?P<gap>[ .-])\d{3}(?P=gap)\d{4}(?![ .-]?\d|\w)"
             r"|(?<![\w.+-])(?!\d\d[./-]\d\d[./-]\d{4}(?!\d))(?=\(?0(?:[ ()/.-]{0,2}\d){8,11}(?![ .-]?\d|\w))"
             r"(?:\(0\d{1,4}\) ?|0\d{1,4}[ /.-])\d{2,8}(?:[ .-]\d{2,4})*(?![ .-]?\d|\w)",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)",
    "name": rf"(?<!\w){_NO_PERSON_BEFORE}{_LISTED} (?!{_NO_PERSON_AFTER}){_CAPITALISED}(?! {_NO_PERSON_AFTER})",
    "titled": rf"(?<!\w){_TITLE}{_CAPITALISED}(?: {_CAPITALISED})?",
    "introduced": rf"(?<!\w){_INTRODUCTION}{_CAPITALISED}(?: {_CAPITALISED})?",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_HINT = re.compile(r"[@=:\d]")
_PERSON = re.compile("|".join(PATTERNS[kind] for kind in ("name", "titled", "introduced")))
_HEAD = re.compile(f"{_TITLE}|{_INTRODUCTION}|")


def luhn(digits: str) -> int:
    """The Luhn sum of a number, modulo 10; 0 for a valid card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10


def iban_rest(number: str) -> int:
    """The remainder by which an IBAN is checked; 1 for a valid one."""
    plain = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def is_entity(kind: str, value: str) -> bool:
    """Whether a match also has the right check digits or structure; order numbers, for one, are no cards."""
    if kind == "card":
        return luhn(re.sub(r"\D", "", value)) == 0
    if kind == "iban":
        return iban_rest(value) == 1
    if kind == "ipv6":
        try:
            return bool(ipaddress.IPv6Address(value))
        except ValueError:
            return False
    return True


class Surrogates:
    """Keyed, type-consistent replacements; the same key always gives the same ones."""

    def __init__(self, secret: str):
        self.secret = hashlib.sha256(secret.encode()).digest()
        self.replace = lru_cache(100_000)(self._replace)

    def _shuffle(self, digits: list[int], radices: list[int], label: str, inverse: bool = False) -> list[int]:
        """A keyed permutation of mixed-radix numbers: each half is shifted by a hash of the other, in turn."""
        digits, half = list(digits), len(digits) // 2
        for turn in reversed(range(8)) if inverse else range(8):
            moved = range(half) if turn % 2 else range(half, len(digits))
            other = digits[half:] if turn % 2 else digits[:half]
            noise = hashlib.shake_256(self.secret + f"{label}|{radices}|{turn}|{other}".encode()).digest(4 * len(digits))
            for i in moved:
                shift = int.from_bytes(noise[4 * i:4 * i + 4], "big")
                digits[i] = (digits[i] + (-shift if inverse else shift)) % radices[i]
        return digits

    def permute(self, value: str, label: str, alphabets: list[str], valid: Callable[[str], bool] = lambda v: True) -> str:
        """Another string of the same format.

        All strings of the format form one cycle; the next valid one on it is taken,
        so the mapping is one-to-one and returns ``value`` only if no other is valid.
        """
        sets = [next((a for a in alphabets if c in a), c) for c in value]
        free = [i for i, a in enumerate(sets) if len(a) > 1]
        radices = [len(sets[i]) for i in free]
        digits = self._shuffle([sets[i].index(value[i]) for i in free], radices, label, inverse=True)
        out = list(value)
        while free:
            for i in range(len(digits)):  # count up by one
                digits[i] = (digits[i] + 1) % radices[i]
                if digits[i]:
                    break
            for i, d in zip(free, self._shuffle(digits, radices, label)):
                out[i] = sets[i][d]
            if "".join(out) == value or valid("".join(out)):
                break
        return "".join(out)

    def _replace(self, kind: str, value: str) -> str:
        if kind == "email":
            # The new domain lies below a reserved top-level domain, so nobody can own it.
            user, domain = value.rsplit("@", 1)
            reserved = re.search(r"(?i)(?:^|\.)example(?:\.(?:com|org|net))?$", domain)
            tail = reserved[0] if reserved else domain[domain.rindex("."):]
            changed = self.permute(user + "@" + domain[:len(domain) - len(tail)], kind + tail.lower(), LETTER_SETS)
            return changed + tail + ("" if reserved else ".example")
        if kind == "secret":
            head = re.match(r"(?s).*?[=:]\s*[\"']?", value)[0]
            body = value[len(head):]
            return head + self.permute(body, kind, [HEX] if set(body) <= set(HEX) else LETTER_SETS)
        if kind == "token":
            head = re.match(r"github_pat_|AKIA|[a-z]+[-_]", value)[0]
            return head + self.permute(value[len(head):], kind + head, LETTER_SETS)
        if kind == "iban":  # the country stays, the check digits follow from the new account
            account = self.permute(value[4:], kind + value[:2], LETTER_SETS)
            return f"{value[:2]}{98 - iban_rest(value[:2] + '00' + account):02}{account}"
        if kind == "ipv6":
            return self.permute(value, kind, [HEX if value == value.lower() else HEX.upper()] if value in (value.lower(), value.upper()) else LETTER_SETS[4:5])
        if kind == "ip":
            shape = lambda v: [len(p) for p in v.split(".")]
            octets = lambda v: all(int(p) < 256 and str(int(p)) == p for p in v.split(".")) and shape(v) == shape(value)
            return self.permute(value, kind, ["0123456789"], octets if octets(value) else lambda v: True)
        if kind == "phone":
            head = re.match(CALLING_CODE + r"|\(?0|", value)[0]  # the country or the leading 0 stays
            return head + self.permute(value[len(head):], kind + head, ["0123456789"])
        if kind == "card":
            rest = luhn(re.sub(r"\D", "", value))
            return value[0] + self.permute(value[1:], kind + value[0], ["0123456789"],
                                           lambda v: luhn(re.sub(r"\D", "", value[0] + v)) == rest)
        head = "" if kind == "name" else _HEAD.match(value)[0]
        return head + " ".join(new for _, new in self.name_parts(kind, value))

    def name_parts(self, kind: str, value: str) -> list[tuple[str, str]]:
        """Each part of a person's name with its surrogate.  A single name after a title is a surname."""
        parts = (value if kind == "name" else value[_HEAD.match(value).end():]).split(" ")
        firsts = 0 if kind == "titled" and len(parts) == 1 else 1
        return [(part, self.first_name(part) if i < firsts else self.permute(part, "name", LETTER_SETS)) for i, part in enumerate(parts)]

    def first_name(self, name: str) -> str:
        names = _NAME_LIST.get(name)
        if not names:
            return self.permute(name, "first name", LETTER_SETS, lambda v: v not in _NAME_LIST)
        moved = self._shuffle([(self._shuffle([names.index(name)], [len(names)], "name", True)[0] + 1) % len(names)], [len(names)], "name")
        return names[moved[0]]

    def rewrite(self, text: str | None) -> tuple[str | None, int]:
        """The text with all entities replaced, and how many there were.

        A part of a person's name that stands alone elsewhere in the text gets the same surrogate as in the full name.
        """
        if not text or not (_HINT.search(text) or _PERSON.search(text)):
            return text, 0  # most texts: no entity can match
        found, people = [m for m in ENTITY.finditer(text) if is_entity(m.lastgroup, m[0])], {}
        for m in found:
            if m.lastgroup in ("name", "titled", "introduced"):
                people = dict(self.name_parts(m.lastgroup, m[0])) | people
        alone = re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(people, key=len, reverse=True))) + r")(?!\w)") if people else None
        out, at, count = [], 0, len(found)
        for start, end, new in [*((m.start(), m.end(), self.replace(m.lastgroup, m[0])) for m in found), (len(text), len(text), "")]:
            between = text[at:start]
            if alone:
                between, n = alone.subn(lambda m: people[m[0]], between)
                count += n
            out += [between, new]
            at = end
        return "".join(out), count


def replace_entities(text: Column, secret: str) -> Column:
    """A struct of the rewritten text and the number of entities replaced in it.  A NULL text stays NULL."""

    @F.pandas_udf("text string, n_entities int")
    def rewrite(texts: pd.Series) -> pd.DataFrame:
        surrogates = _surrogates(secret)
        return pd.DataFrame([surrogates.rewrite(t) for t in texts], columns=["text", "n_entities"])

    return rewrite(text)


@lru_cache(4)
def _surrogates(secret: str) -> Surrogates:
    return Surrogates(secret)


def pseudonymise(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced; other columns, repeated rows and order of columns stay."""
    return docs.withColumn(text, replace_entities(F.col(text), secret)["text"])
