"""PII patterns and weak supervision labeling functions. Expressions use the columns returned by `find_matches`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    coalesce,
    col,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from stallbook.llm.spans import case_by_kind
from stallbook.llm.weak_supervision import ABSTAIN, AGAINST, FOR

# Matches that pass validation are always treated as PII. Possessive quantifiers and anchoring at the start of a
# character run do not change the matches, but keep matching linear and avoid stack overflows on very long runs.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Gazetteers: common given names, street types, large mail providers, countries that use IBANs,
# and words that start a sentence or name an organisation, role or place.
GIVEN_NAMES = """
    alexander alice ana andrea andreas anna anne antonio barbara bob carlos carmen catherine charles christian
    claire claudia daniel david elena elizabeth emily emma francisco françois george hans isabel isabelle jacques
    james jane javier jean jennifer jessica john josé joseph juan julia jürgen karen klaus laura linda lucía luis
    manuel maría maria marie mark martin mary michael michel miguel monika nathalie nicolas olivia patricia paul
    peter petra philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""".split()
STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Terrace Way".split()
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo".split()
)
IBAN_COUNTRIES = (
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE".split()
)
NAME_STOPWORDS = """
    and bank city company customer das department der des die el for gmbh group in inc la las le les license los
    ltd manager member new north of office public san service south support team that the this to university with
""".split()

# The part of a name after its initial capital, as in Smith, O'Brien, McDonald and Jean-Luc.
_NAME_TAIL = r"(?:['’]\p{Lu})?+\p{Ll}{1,20}+(?:-?\p{Lu}\p{Ll}{1,20}+)?+"

# These patterns only produce candidates for the labeling functions to vote on.
LOOSE_PATTERNS = {
    "spelled_email": r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(](?i:at)[\])] ?| (?i:at) )[\w-]{1,63}+"
    r"(?:(?: ?[\[(](?i:dot)[\])] ?| (?i:dot) |\.)[\w-]{1,63}+){1,5}+",
    "local_phone": r"[(0-9](?<![\w+(.-].)[0-9]{1,4}+\)?[ ./-]?[0-9]{2,4}+(?:[ .-][0-9]{2,8}+){1,3}+(?!\w|[.-][0-9])",
    "national_id": r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
    "iban": r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "birth_date": r"[0-9](?<![\w./-].)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{1,4}(?!\w|[./-][0-9])",
    "address": r"[0-9](?<![\w.,-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}{1,20}+){2,3}",
    "name": rf"\p{{Lu}}(?<!\p{{L}}.){_NAME_TAIL}(?<!Dear|Hi|Hello|Contact|Call|Mrs?|Ms|Dr|Herr|Frau)"
    rf" \p{{Lu}}{_NAME_TAIL}(?!\p{{L}})",
}

# Cheap patterns found in every match of a kind. The email patterns are expensive, since any word may start a match.
PREFILTER_PATTERNS = {
    "email": "@",
    "spelled_email": r"[ \[(](?i:at)[ \])]",
    **dict.fromkeys(
        [
            "ip",
            "card",
            "phone",
            "local_phone",
            "national_id",
            "iban",
            "birth_date",
            "address",
        ],
        "[0-9]",
    ),
}

# Context keywords preceding a candidate: CUES support a specific kind, NEGATIVE_CUES count against all kinds.
CUES = {
    "spelled_email": "contact|correo|courriel|e-?mail|reach|write",
    "local_phone": "call|cell|fax|handy|mobile|móvil|phone|tel|telefon|teléfono|telephone|téléphone",
    "national_id": "social security|ssn|tax id|taxpayer",
    "iban": "account|compte|cuenta|iban|konto|transfer",
    "birth_date": "birth|birthday|born|dob|geboren|nacido|nacimiento|naissance|née?",
    "address": "address|adresse|deliver to|dirección|lives? at|resides? at|ship to",
    "name": "contact|dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|patient|prof|señora?|signed|sincerely",
}
NEGATIVE_CUES = "build|figure|invoice|isbn|model|order|page|part|release|section|serial|sku|table|ticket|version"


def is_valid() -> Column:
    """Return whether a RULES match passes the validation for its kind."""
    octets_in_range = forall(
        split("value", r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    checks = {
        "email": lit(True),
        "ip": octets_in_range,
        "card": when(
            length(_extract_digits()).between(13, 19), _passes_luhn(_extract_digits())
        ).otherwise(False),
        "phone": length(_extract_digits()).between(9, 15),
    }
    return case_by_kind(checks)


def spelling_labelers() -> dict[str, Column]:
    """Return the labeling functions that vote on the text of a LOOSE_PATTERNS match."""
    value = col("value")
    words = split(lower("value"), r"[^\p{L}0-9]+")
    has_standard_format = {
        "spelled_email": value.rlike(
            r"(?i)[\[(]at[\])]|\Wdot\W+(com|org|net|edu|gov|[a-z]{2})$"
        ),
        "local_phone": value.rlike(
            r"^(\(\d{3}\) ?\d{3}[ -]\d{4}|\d{3}([.-])\d{3}\2\d{4}|0\d([ .]\d\d){4})$"
        ),
        "national_id": value.rlike(r"^\d{3}-\d\d-\d{4}$"),
        "iban": length(replace(value, lit(" "))).between(15, 34),
    }
    is_invalid = {
        "spelled_email": ~value.rlike(r"\W[A-Za-z]{2,6}$"),
        "local_phone": ~length(_extract_digits()).between(7, 12),
        "national_id": _extract_digits().rlike(r"^(000|666|9|...00)|0000$"),
        "iban": ~_passes_mod_97(value),
        "birth_date": ~value.rlike(
            r"^((19|20)\d\d\D[01]?\d\D[0-3]?\d|[0-3]?\d\D[0-3]?\d\D(19|20)?\d\d)$"
        ),
    }
    in_gazetteer = {
        "spelled_email": arrays_overlap(words, lit(MAIL_PROVIDERS)),
        "iban": left(value, lit(2)).isin(IBAN_COUNTRIES),
        "address": arrays_overlap(split(value, " "), lit(STREET_TYPES)),
        "name": words[0].isin(GIVEN_NAMES),
    }
    has_name_stopword = (col("kind") == "name") & arrays_overlap(
        words, lit(NAME_STOPWORDS)
    )
    return {
        "layout": _vote(case_by_kind(has_standard_format), None),
        "check": _vote(
            case_by_kind({"iban": _passes_mod_97(value)}), case_by_kind(is_invalid)
        ),
        "placeholder": _vote(
            None, value.rlike(r"^(\S+) \1$") | _extract_digits().rlike(r"^(\d)\1{6,}$")
        ),
        "gazetteer": _vote(
            case_by_kind(in_gazetteer) & ~has_name_stopword, has_name_stopword
        ),
    }


def context_labelers() -> dict[str, Column]:
    """Return the labeling functions that vote on the text surrounding a match."""
    in_title_case_context = col("before").rlike(r"(^|\p{Lu}\p{L}*) \z") & col(
        "after"
    ).rlike(r"^ (\z|\p{Lu})")
    return {
        "cue": _vote(
            case_by_kind({kind: _follows_cue(cues) for kind, cues in CUES.items()}),
            None,
        ),
        "counter_cue": _vote(
            None,
            _follows_cue(NEGATIVE_CUES)
            | col("after").rlike(r"^ ?(%|€|(kg|km|mm|MB|GB)\b)"),
        ),
        "heading": _vote(None, (col("kind") == "name") & in_title_case_context),
    }


def _vote(is_positive: Column | None, is_negative: Column | None) -> Column:
    cases = [
        when(condition, vote)
        for condition, vote in ((is_positive, FOR), (is_negative, AGAINST))
        if condition is not None
    ]
    return coalesce(*cases, lit(ABSTAIN))


def _follows_cue(cues: str) -> Column:
    """Return whether a cue precedes the candidate, with at most two short words between them."""
    return lower("before").rlike(
        rf"(?<!\p{{L}})({cues})(\P{{L}}+\p{{L}}{{1,6}}){{0,2}}\P{{L}}+\z"
    )


def _extract_digits() -> Column:
    return regexp_replace("value", "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace(iban, lit(" ")), "^(....)(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1
