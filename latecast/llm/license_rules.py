"""Licence detection rules, ordered from highest to lowest confidence.

Patterns are regular expressions over normalized text: lowercase words joined by single spaces, with
no punctuation ("GPL-2.0+" becomes "gpl 2 0"). Patterns match whole words only.
"""

from collections.abc import Iterator
from typing import NamedTuple


class Rule(NamedTuple):
    """A licence detection rule.

    Every match of ``pattern`` must contain one of the space-separated ``keywords``.
    """

    label: str
    keywords: str
    pattern: str
    confidence: float


# The three most common licence statements, counted separately in reports.
CORE_RULES = (
    Rule("mit", "mit", "under the mit license", 0.9),
    Rule("apache-2", "apache", "apache license version 2", 0.9),
    Rule("cc-by-nc", "cc", "cc by nc", 0.9),
)

_LICENSE = "licen[cs]e"
_VERSION = "(?:version |ver |v ?)?"

# Patterns for normalized SPDX identifiers, keyed by label.
_SPDX_IDENTIFIERS = {
    "0bsd": "0bsd",
    "afl-3": "afl 3 0",
    "agpl-3": "agpl 3 0(?: only| or later)?",
    "apache-1.1": "apache 1 1",
    "apache-2": "apache 2 0",
    "artistic-2": "artistic 2 0",
    "blueoak-1": "blueoak 1 0 0",
    "boost-1": "bsl 1 0",
    "bsd-2-clause": "bsd 2 clause",
    "bsd-3-clause": "bsd 3 clause",
    "bsd-4-clause": "bsd 4 clause",
    "busl-1.1": "busl 1 1",
    "cc0": "cc0 1 0",
    "cddl": "cddl 1 [01]",
    "epl-1": "epl 1 0",
    "epl-2": "epl 2 0",
    "eupl": "eupl 1 [012]",
    "gpl-2": "gpl 2 0(?: only| or later)?",
    "gpl-3": "gpl 3 0(?: only| or later)?",
    "isc": "isc",
    "lgpl-2.1": "lgpl 2 1(?: only| or later)?",
    "lgpl-3": "lgpl 3 0(?: only| or later)?",
    "mit": "mit",
    "mit-0": "mit 0",
    "mpl-2": "mpl 2 0",
    "ms-pl": "ms pl",
    "ncsa": "ncsa",
    "ofl": "ofl 1 [01]",
    "postgresql": "postgresql",
    "unlicense": "unlicense",
    "upl-1": "upl 1 0",
    "wtfpl": "wtfpl",
    "zlib": "zlib",
}

# Sentences from the texts of the licences themselves.
_LICENSE_TEXT_PATTERNS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "boost-1",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl",
        "font",
        "permission is hereby granted free of charge to any person obtaining a copy of the font",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the names? of (?:\S+ ){1,20}?used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-2",
        "compliance",
        f"may not use this file except in compliance with the {_LICENSE}",
    ),
    (
        "mpl-2",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "fsf-all-permissive",
        "royalty",
        "are permitted in any medium without royalty provided",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("sqlite-blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("hpnd", "supporting", "this permission notice appear in supporting documentation"),
)

# URLs at which licences are published.
_URL_PATTERNS = (
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("boost-1", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl", "sil", "scripts sil org ofl"),
)

# Versioned licence families: (label, name keywords, name pattern, abbreviation, versions).
_VERSIONED_LICENSES = (
    (
        "agpl",
        "affero",
        f"(?:gnu )?affero (?:general public {_LICENSE}|gpl)",
        "agpl",
        "1 3",
    ),
    (
        "lgpl",
        "lesser library",
        f"(?:gnu )?(?:lesser|library) (?:general public {_LICENSE}|gpl)",
        "lgpl",
        "2.1 2 3",
    ),
    ("gpl", "general", f"(?:gnu )?general public {_LICENSE}", "gpl", "1 2 3"),
    (
        "gfdl",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE}",
        "gfdl",
        "1.1 1.2 1.3",
    ),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}", "mpl", "1.1 1 2"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}", "epl", "1 2"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}", "asl", "1.1 1 2"),
    ("afl", "academic", f"academic free {_LICENSE}", "afl", "2.1 3"),
    ("osl", "software", f"open software {_LICENSE}", "osl", "2.1 3"),
)

_NO_DERIVATIVES = "no ?deriv(?:s|atives|ative works)"

# Patterns for spelled-out Creative Commons terms, keyed by licence code.
_CREATIVE_COMMONS_TERMS = {
    "by nc nd": f"attribution non ?commercial {_NO_DERIVATIVES}",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc": "attribution non ?commercial",
    "by nd": f"attribution {_NO_DERIVATIVES}",
    "by sa": "attribution share ?alike",
    "by": "attribution",
}

_NAME_PATTERNS = (
    ("mit-0", "mit", "mit no attribution"),
    ("mit", "mit expat", f"(?:mit|expat) (?:style )?{_LICENSE}d?"),
    (
        "mit",
        "mit",
        f"(?:{_LICENSE}d|released|distributed|available) under (?:the )?mit",
    ),
    ("mit", "mit", f"(?:{_LICENSE}|licencia|licenza) mit|unter der mit lizenz"),
    ("apache-2", "apache", f"apache {_VERSION}2(?: 0)? (?:{_LICENSE}d?|lizenz)"),
    (
        "apache-2",
        "apache",
        f"(?:{_LICENSE}|licencia|under(?: the)?) apache {_VERSION}2(?: 0)?",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:3|three) clause bsd(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd {_LICENSE}",
    ),
    ("0bsd", "bsd", f"bsd zero clause|zero clause bsd(?: {_LICENSE})?"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("boost-1", "boost", f"boost software {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("artistic-2", "artistic", f"artistic {_LICENSE} {_VERSION}2(?: 0)?"),
    (
        "artistic-1",
        "artistic",
        f"artistic {_LICENSE} {_VERSION}1(?: 0)?|perl artistic {_LICENSE}",
    ),
    ("perl", "perl", "under the same terms as perl itself"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"the php {_LICENSE}"),
    ("ruby", "ruby", f"the ruby {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cddl", "cddl", f"cddl (?:{_VERSION}1 [01]|{_LICENSE})"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("eupl", "eupl", f"eupl(?: {_VERSION}1 [012])?"),
    ("cecill", "cecill", f"cecill(?: [bc]| {_VERSION}2(?: 1)?)?"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("upl-1", "permissive", f"universal permissive {_LICENSE}"),
    ("ecl-2", "educational", f"educational community {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("mulan-2", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak-1", "oak", f"blue oak model {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("commons-clause", "commons", f"commons clause(?: {_LICENSE} condition)?"),
    (
        "polyform",
        "polyform",
        "polyform (?:non ?commercial|shield|strict|small business|perimeter)",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    (
        "openrail",
        "openrail rail",
        f"(?:creativeml|bigscience|bigcode) open ?rail|openrail {_LICENSE}",
    ),
    ("odbl", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    (
        "cdla",
        "community cdla",
        f"community data {_LICENSE} agreement|cdla (?:permissive|sharing)",
    ),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    ("gpl", "publique", "licence publique générale(?: gnu)?"),
    ("gpl", "pública", "licencia pública general(?: de)? gnu"),
)

# Generic notices that do not name a specific licence.
_NOTICE_PATTERNS = (
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("creative-commons", "commons", f"creative commons (?:{_LICENSE}d?|lizenz)"),
    ("creative-commons", "commons", "(?:licence|licencia|licenza) creative commons"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|text|code|software) is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "(?:est|placée?) dans le domaine public"),
    ("public-domain", "dominio", "(?:está en el|obra de) dominio público"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("no-redistribution", "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "no-redistribution",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-redistribution",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction) (?:\S+ ){0,10}?prohibited",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal )?non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:prohibited|not permitted)",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-model-training",
        "train training",
        "(?:may|must) not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    (
        "no-model-training",
        "mining",
        "text and data mining (?:rights )?(?:is|are) (?:reserved|prohibited)",
    ),
)


def _versioned_rules() -> Iterator[tuple[str, str, str]]:
    for family, keywords, name, abbrev, versions in _VERSIONED_LICENSES:
        for version in versions.split():
            label, major = f"{family}-{version}", version[0]
            number = (
                version.replace(".", " ") if "." in version else f"{version}(?: 0)?"
            )
            fsf_clause = (
                "(?: as published by the free software foundation(?: either)?)?"
            )
            yield label, keywords, f"{name}(?: {abbrev})?{fsf_clause} {_VERSION}{number}"
            yield label, keywords, f"version {number} of the {name}"
            abbrev_keywords = f"{abbrev} {abbrev}v{major} {abbrev}{major}"
            yield label, abbrev_keywords, f"{abbrev}(?: {_VERSION}|v)?{number}"


def _unversioned_rules() -> Iterator[tuple[str, str, str]]:
    for family, keywords, name, abbrev, _ in _VERSIONED_LICENSES:
        yield family, keywords, name
        yield family, abbrev, f"(?:{_LICENSE}d|released) under (?:the )?(?:gnu )?{abbrev}"
        yield family, abbrev, f"gnu {abbrev}|{abbrev} {_LICENSE}d?"


def _creative_commons_rules() -> Iterator[tuple[str, str, str]]:
    for code, terms in _CREATIVE_COMMONS_TERMS.items():
        label = "-".join(["cc", *code.split()])
        yield label, "creativecommons", f"creativecommons org licenses {code}"
        yield label, "cc", f"cc {code}(?: [1-4] [05])?"
        yield label, "commons", f"creative commons (?:{_LICENSE} )?(?:{terms}|{code})"
        yield label, "attribution", f"{terms} [1-4] [05] (?:international|unported|generic)"


def _spdx_tag_rules() -> Iterator[tuple[str, str, str]]:
    for label, identifier in _SPDX_IDENTIFIERS.items():
        yield label, "spdx", f"spdx license identifier {identifier}"


RULES = (
    *(Rule(*rule, 1.0) for rule in _spdx_tag_rules()),
    *(Rule(*rule, 0.95) for rule in (*_LICENSE_TEXT_PATTERNS, *_URL_PATTERNS)),
    *CORE_RULES,
    *(Rule(*rule, 0.9) for rule in (*_versioned_rules(), *_creative_commons_rules())),
    *(Rule(*rule, 0.8) for rule in _NAME_PATTERNS),
    *(Rule(*rule, 0.6) for rule in (*_unversioned_rules(), *_NOTICE_PATTERNS)),
)
