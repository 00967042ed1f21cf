"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstack.llm.spans import count_kind, find_spans, listed

KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("iban",)

# Runs are matched possessively from their first character, so that a long run without a
# match is read once. \G lets a match begin right where the one before it ended.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Countries by the length of their account numbers, those that use them outside the registry included.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
IBAN = "(?<![A-Za-z0-9])(?:" + "|".join(
    f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?+[A-Z0-9]){{{size - 4}}}" for size, names in IBAN_COUNTRIES.items()
) + ")(?![A-Za-z0-9])"

BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Words that make a kind more likely when they stand just before it.
CONTEXT = {
    "email": "mail|contact|write to|address",
    "ip": r"\bip\b|host|server|address|login",
    "card": "card|visa|master|credit|debit|payment",
    "phone": "phone|tel|call|mobile|fax|contact",
    "iban": "iban|account|bank|konto|compte|cuenta",
}
PATTERN_SCORE, CHECKSUM_SCORE, CONTEXT_SCORE = 0.5, 0.3, 0.2


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97_valid(code: Column) -> Column:
    """Whether an account number leaves 1 when its rearranged digits are divided by 97."""
    plain = F.regexp_replace(code, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def add(rest: Column, i: Column) -> Column:
        value = F.conv(F.substr(turned, i, F.lit(1)), 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _score(kind: str, confirmed: bool, before: Column) -> Column:
    base = PATTERN_SCORE + (CHECKSUM_SCORE if confirmed else 0)
    return F.when(F.lower(before).rlike(CONTEXT[kind]), base + CONTEXT_SCORE).otherwise(base)


def personal_data(text: Column) -> Column:
    """Every span of personal data in ``text``, by kind and then by position.

    Kinds are e-mail addresses, IPv4 addresses, payment cards of 16 to 19 digits that pass
    the Luhn check, international phone numbers of 8 to 15 digits, and bank accounts of
    their country's length that pass the modulo-97 check. Each has a score from 0.5 to 1: a checksum adds 0.3, a word
    such as "card" or "call" just before it 0.2. A null or empty text has no spans.
    """
    text = F.coalesce(text, F.lit(""))

    def card(hit: Column, before: Column) -> Column:
        digits = _digits(hit)
        return F.when(F.length(digits).between(16, 19), F.when(
            luhn_valid(digits), _score("card", True, before)))

    rules = [
        ("email", EMAIL, text.contains("@"), lambda hit, before: _score("email", False, before)),
        ("ip", IP, text.rlike(r"[0-9]\.[0-9]"), lambda hit, before: F.when(
            hit.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), _score("ip", False, before))),
        ("card", CARD, text.rlike("[0-9][ -]?[0-9][ -]?[0-9]"), card),
        ("phone", PHONE, text.contains("+"), lambda hit, before: F.when(
            F.length(_digits(hit)).between(8, 15), _score("phone", False, before))),
        ("iban", IBAN, text.rlike("[A-Z][0-9][0-9]"), lambda hit, before: F.when(
            mod97_valid(hit), _score("iban", True, before))),
    ]
    return F.concat(*(find_spans(text, kind, rank, pattern, score, hint)
                      for rank, (kind, pattern, hint, score) in enumerate(rules)))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``found``, the array of :func:`personal_data`.

    Repeated rows and ids give one row each; other columns are left behind.
    """
    return docs.select(F.col(id_column), personal_data(F.col(text_column)).alias("found"))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts by kind, the positions of all personal data and their highest score, per document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = F.filter("found", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id", *(count_kind(F.col("found"), k).alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda s: s["score"])).alias("top_score"))
