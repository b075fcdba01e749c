"""Synthetic labelled sentences for training a PII redaction model without manual annotation.

No real personal data is used: every value is randomly generated from a template.
"""

import string
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cardlake.sources.datasets import create_small_df

# Character set for each template placeholder.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}
_FILLER_WORDS = "the of and it was on with this, but und der nicht les dans que para then. We see".split()


class _TemplateGroup(NamedTuple):
    """Lead-ins and value templates for one `kind` (None if not PII); `|` separates alternatives."""

    kind: str | None
    lead_ins: str
    templates: str


_CARD_TEMPLATES = (
    "################|#### #### #### ####|####-####-####-####|#### ###### #####"
)
_LONG_NUMBER_TEMPLATES = "|".join("#" * length for length in (12, 13, 14, 18, 19))
_PHONE_TEMPLATES = "(###) ###-####|###-###-####|+# (###) ###-####|+## ## #### ####|0## ### ####|06 ## ## ## ##"
_PLAIN_NUMBER_TEMPLATES = "1#########|4##########|2## ### ###|1#.###.###"
_DATE_TEMPLATES = "19##-0#-1#|20##-1#-2#|1#/0#/19##|#.#.20##"
_HASH_TEMPLATES = "|".join(
    ("%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%")
)
_CODE_TEMPLATES = "|".join(("*" * 23 + "#", "#" + "*" * 39))
_IBAN_TEMPLATES = "DE## #### #### #### #### ##|FR##############^##########|GB## ^^^^ #### #### #### ##"
_API_KEY_TEMPLATES = "|".join(
    ("AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31, "xoxb-#" + "*" * 23)
)
_NAME_TEMPLATES = "^~~ ^~~~~~|^~~~~~ ^~~~~~~~|^~~~-^~~~ ^~~~~|^~~~~ ^~~~ ^~~~~~"
_ADDRESS_TEMPLATES = (
    "## ^~~~~ Street|#### ^~~~ ^~~~~ Ave|^~~~~straße ##|# rue de la ^~~~|Calle ^~~~~ ##"
)

_TEMPLATE_GROUPS = (
    _TemplateGroup(
        "spelled_email",
        "|mail |contact: ",
        "~~~~.~~~ (at) ~~~~~ (dot) com|~~~~[at]~~~~.org",
    ),
    _TemplateGroup(
        "spelled_email",
        "|write to |e-mail ",
        "~~~~~ at ~~~~~~ dot com|~~~# at ~~~~ dot de",
    ),
    _TemplateGroup(
        None, "", "look at the dot ~~~~~|stop at each dot ~~~~|~~~~ at a dot product"
    ),
    _TemplateGroup(
        "ipv6",
        "|client |IP: ",
        "2001:db8:%%%%:%%:%%%%:%%%:%%%%:%%%%|2001:db8::%%%%:%%%",
    ),
    _TemplateGroup(None, "|at |from ", "1#:##:##|#:##:##|#:#:#|0#:##:##:##"),
    _TemplateGroup("account", "||card |Visa: |Konto ", _CARD_TEMPLATES),
    _TemplateGroup(
        "account", "account no. |card number |tarjeta ", _LONG_NUMBER_TEMPLATES
    ),
    _TemplateGroup(
        None, "order |tracking no. |serial: |invoice |ticket |0.", _CARD_TEMPLATES
    ),
    _TemplateGroup(None, "||ISBN |timestamp=|parcel |3.", _LONG_NUMBER_TEMPLATES),
    _TemplateGroup(None, "|in ", "19## 19## 20##|#### #### ####"),
    _TemplateGroup("other_phone", "||call |Tel. |mobile: ", _PHONE_TEMPLATES),
    _TemplateGroup("other_phone", "phone |call me on |fax: ", _PLAIN_NUMBER_TEMPLATES),
    _TemplateGroup(
        None, "||total |$|population of |timestamp: ", _PLAIN_NUMBER_TEMPLATES
    ),
    _TemplateGroup(None, "part |SKU: |item no. ", "###-###-####"),
    _TemplateGroup("national_id", "|SSN |social security no. ", "###-##-####"),
    _TemplateGroup("national_id", "SSN: |passport |tax id ", "#########|### ## ####"),
    _TemplateGroup(None, "||order |size: |€", "#########|### ## ####"),
    _TemplateGroup(None, "part |ref. ", "###-##-####"),
    _TemplateGroup("iban", "|IBAN |transfer to ", _IBAN_TEMPLATES),
    _TemplateGroup(None, "|serial |SKU ", "^^##^^^^####^^^^|^^## ^^^^ ^^^^ ^^^^"),
    _TemplateGroup(
        "birth_date", "born |born on |DOB: |date of birth |geb. ", _DATE_TEMPLATES
    ),
    _TemplateGroup(None, "||on |published |updated: ", _DATE_TEMPLATES),
    _TemplateGroup(
        "secret",
        'token = "|api_key: |SECRET=|Bearer |password ',
        f"{_HASH_TEMPLATES}|{_CODE_TEMPLATES}",
    ),
    _TemplateGroup("secret", '||key = "|use ', _API_KEY_TEMPLATES),
    _TemplateGroup(
        None,
        '||commit |checksum: |etag = "|id=|/',
        f"{_HASH_TEMPLATES}|{_CODE_TEMPLATES}",
    ),
    _TemplateGroup(None, '|name = "|/', "~~~~~~_~~~~~_20##_~#|~~~~~-~~~~~~~-#-~~~~"),
    _TemplateGroup(
        "street_address", "||lives at |address: |ship to ", _ADDRESS_TEMPLATES
    ),
    _TemplateGroup(None, "page |figure |item |$", "## ^~~~~ Way|### ^~~~ Drive"),
    _TemplateGroup(
        "person_name", "Mr. |Dr. |Dear |Frau |name: |signed |regards, ", _NAME_TEMPLATES
    ),
    _TemplateGroup(None, "||in |under the |see ", _NAME_TEMPLATES),
)


def _generate_example(rng: Random) -> tuple[str, list[dict]]:
    kind, lead_ins, templates = rng.choice(_TEMPLATE_GROUPS)
    template = rng.choice(templates.split("|"))
    value = "".join(rng.choice(_ALPHABETS.get(symbol, symbol)) for symbol in template)
    filler = rng.sample(_FILLER_WORDS, rng.randrange(6))
    prefix = " ".join([*filler, rng.choice(lead_ins.split("|"))])
    suffix = '"' * prefix.endswith('"') + rng.choice((" ", " ", ". ", ", ", "\n"))
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if kind
        else []
    )
    return prefix + value + suffix + " ".join(rng.sample(_FILLER_WORDS, 4)), spans


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 42
) -> DataFrame:
    """Generate `count` rows of `text` and its PII `spans`; about half are hard negatives."""
    rng = Random(seed)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return create_small_df(
        spark, schema, [_generate_example(rng) for _ in range(count)]
    )
