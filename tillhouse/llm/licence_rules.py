"""Sentence patterns for common licences and notices, and the rules that map sequences of them to licences.

Patterns match normalised sentences: lower case, the spelling "license", single spaces, and no punctuation except
the dot in a version number and a trailing plus.
"""

# Prefilter: only matching sentences are classified, and texts with no match skip sentence splitting entirely.
LICENCE_CUE_PATTERN = (
    r"licen[cs]|rights|copyright|©|permission|redistribut|warrant|public\W+domain|creative\W*commons|gpl|\bcc\W*(by|0)"
    r"|under\W+(the\W+)?(terms|mit|apache|bsd|mpl|epl|isc|zlib|gfdl)|later\W+version|unencumbered|endorse|advertising"
    r"|misrepresented|plainly\W+marked|confidential|prohibited|provided\W+(by|as)|in\W+no\W+event|free\W+to\W+copy"
)

# An unrecognised sentence containing one of these terms may be a licence statement, so it is reported for review.
LEGAL_TERMS_PATTERN = r"\blicense[ds]?\b|\bredistribut|\bpermission is\b"

_VERB = r"(?:(?:re)?licensed|released|(?:re)?distributed|available|published|provided|covered|governed|subject|modify it)"
_TERMS = (
    r"(?:(?:the )?terms (?:and conditions )?of )?(?:either (?:of )?)?(?:the |an? )?"
)
_OPENING = (
    rf"{_VERB} (?:under|(?:by|to)(?=.{{0,200}} license\b))|^license|license identifier"
)
_GRANT = rf"(?:{_OPENING}|(?<=\w )(?:or|and)(?: under)?) {_TERMS}"
_VERSION = r"(?: license)?(?: ?(?:version |v ?)?(?P<version>\d(?:\.\d)?))?\b"
_COMMONS = r"(?:(?:creative commons )?cc by|creative commons (?:attribution|by))"
_COMMONS_GRANT = rf"(?:{_GRANT}{_COMMONS}|creativecommons org licenses by)"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv(?:s|atives|ative works))"
_SA = r" (?:sa|share ?alike)"

# A grant starting with "or" or "and" is only valid directly after another grant, as in a dual licence.
CONTINUATION = r"(?:or|and) "

# Sentence identifier -> pattern. If several patterns match at the same position, the first takes precedence.
# A captured version is appended to the identifier, e.g. GplGrant-3.0.
SENTENCE_PATTERNS = {
    "Denial": rf"\b(?:not|never|no longer|isn t|aren t|wasn t|cannot) (?:be |been )?(?:{_VERB}|in the public domain)",
    "AgplGrant": rf"{_GRANT}(?:gnu )?(?:affero (?:general public license|gpl)|agpl){_VERSION}",
    "LgplGrant": rf"{_GRANT}(?:gnu )?(?:(?:lesser|library) (?:general public license|gpl)|lgpl){_VERSION}",
    "GplGrant": rf"{_GRANT}(?:gnu )?(?:general public license|gpl){_VERSION}",
    "GfdlGrant": rf"{_GRANT}(?:gnu )?(?:free documentation license|gfdl){_VERSION}",
    "GnuVersion": r"\bversion (?P<version>\d(?:\.\d)?) (?:of the license|(?=or (?:at your option )?any later))",
    "OrLater": r"\bor (?:at your option )?any later version|(?<=\d )or later\b|(?<=\d)\+",
    "ApacheGrant": rf"(?:{_GRANT}|apache org licenses (?=license))(?:apache(?: software)?|license(?= 2)){_VERSION}",
    "MplGrant": rf"{_GRANT}(?:mozilla public|mpl){_VERSION}",
    "EplGrant": rf"{_GRANT}(?:eclipse public|epl){_VERSION}",
    "BoostGrant": rf"{_GRANT}boost software{_VERSION}",
    "MitGrant": rf"{_GRANT}(?:mit|expat)(?: license\b|$|(?= or | and | see | style ))|^(?:the )?mit license(?: mit)?$",
    "IscGrant": rf"{_GRANT}isc\b(?: license)?",
    "ZlibGrant": rf"{_GRANT}zlib\b(?: license)?",
    "Bsd3Grant": rf"{_GRANT}(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)\b(?: license)?",
    "Bsd2Grant": rf"{_GRANT}(?:bsd 2 clause|(?:2 clause|simplified) bsd)\b(?: license)?",
    "BsdGrant": rf"{_GRANT}bsd\b(?: style)?(?: license)?",
    "UnlicenseGrant": rf"{_GRANT}unlicense\b|this is free and unencumbered software released into the public domain",
    "CcZeroGrant": rf"{_GRANT}(?:creative commons )?(?:cc ?0|zero 1\.0)\b|creativecommons org publicdomain zero",
    "CcByNcNdGrant": rf"{_COMMONS_GRANT}{_NC}{_ND}{_VERSION}",
    "CcByNcSaGrant": rf"{_COMMONS_GRANT}{_NC}{_SA}{_VERSION}",
    "CcByNcGrant": rf"{_COMMONS_GRANT}{_NC}{_VERSION}",
    "CcByNdGrant": rf"{_COMMONS_GRANT}{_ND}{_VERSION}",
    "CcBySaGrant": rf"{_COMMONS_GRANT}{_SA}{_VERSION}",
    "CcByGrant": rf"{_COMMONS_GRANT}{_VERSION}",
    "MitPermission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitNotice": r"the above copyright notice and this permission notice (?:\w+ ){0,4}shall be included in all copies",
    "IscPermission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "IscNotice": r"the above copyright notice and this permission notice appear in all copies",
    "BsdPermission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain the (?:above )?copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "ZlibPermission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "ZlibOrigin": r"the origin of this software must not be misrepresented",
    "ZlibAltered": r"altered source versions must be plainly marked as such",
    "AsIs": r"(?:the|this) software is provided (?:by (?:\w+ ){1,12})?as is\b",
    "NoLiability": r"in no event (?:shall|will) (?:\w+ ){1,12}be (?:held )?liable",
    "GnuNoWarranty": r"distributed in the hope that it will be useful but without any warranty",
    "PublicDomain": r"\b(?:released|placed|dedicated|(?:work|file|code|software) is) (?:in|into|to) the public domain",
    "Confidential": r"\b(?:proprietary and confidential|confidential and proprietary)\b",
    "NoCopying": r"\bunauthori[sz]ed (?:copying|reproduction|distribution) (?:\w+ ){0,12}prohibited",
    "AllRightsReserved": r"\ball rights reserved\b",
    "Copyright": r"\bcopyright (?:c |copyright )?\d{4}\b",
}

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Each rule is (licence, category, sequence of sentence identifiers), using SPDX ids where the text is precise enough.
# Up to two unrecognised sentences may separate consecutive identifiers, and {v} is an optional version. Rules are
# applied in order and consume the sentences they match, so a longer rule must precede any rule it contains.
RULES = (
    *(
        (f"{name}{{v}}{suffix}", category, sequence)
        for name, grant, category in (
            ("AGPL", "AgplGrant", "copyleft"),
            ("LGPL", "LgplGrant", "weak-copyleft"),
            ("GPL", "GplGrant", "copyleft"),
            ("GFDL", "GfdlGrant", "copyleft"),
        )
        for suffix, sequence in (
            ("-or-later", f"{grant} GnuVersion{{v}} OrLater"),
            ("-or-later", f"{grant}{{v}} OrLater"),
            ("-only", f"{grant} GnuVersion{{v}}"),
            ("", grant),
            ("-only", f"{grant}{{v}}"),
        )
    ),
    (
        "BSD-4-Clause",
        "permissive",
        "BsdPermission BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    ("BSD-3-Clause", "permissive", "BsdPermission BsdSource BsdBinary BsdEndorsement"),
    ("BSD-2-Clause", "permissive", "BsdPermission BsdSource BsdBinary"),
    ("BSD-3-Clause", "permissive", "Bsd3Grant"),
    ("BSD-2-Clause", "permissive", "Bsd2Grant"),
    ("BSD", "permissive", "BsdGrant"),
    ("MIT", "permissive", "MitPermission MitNotice"),
    ("MIT-0", "permissive", "MitPermission AsIs"),
    ("MIT", "permissive", "MitGrant"),
    ("ISC", "permissive", "IscPermission IscNotice"),
    ("0BSD", "permissive", "IscPermission AsIs"),
    ("ISC", "permissive", "IscGrant"),
    ("Zlib", "permissive", "ZlibPermission ZlibOrigin ZlibAltered"),
    ("Zlib", "permissive", "ZlibGrant"),
    ("Apache{v}", "permissive", "ApacheGrant{v}"),
    ("BSL{v}", "permissive", "BoostGrant{v}"),
    ("MPL{v}", "weak-copyleft", "MplGrant{v}"),
    ("EPL{v}", "weak-copyleft", "EplGrant{v}"),
    ("CC-BY-NC-ND{v}", "non-commercial", "CcByNcNdGrant{v}"),
    ("CC-BY-NC-SA{v}", "non-commercial", "CcByNcSaGrant{v}"),
    ("CC-BY-NC{v}", "non-commercial", "CcByNcGrant{v}"),
    ("CC-BY-ND{v}", "no-derivatives", "CcByNdGrant{v}"),
    ("CC-BY-SA{v}", "copyleft", "CcBySaGrant{v}"),
    ("CC-BY{v}", "permissive", "CcByGrant{v}"),
    ("CC0-1.0", "public-domain", "CcZeroGrant"),
    ("Unlicense", "public-domain", "UnlicenseGrant"),
    ("LicenseRef-Public-Domain", "public-domain", "PublicDomain"),
    ("LicenseRef-Proprietary", "proprietary", "Confidential"),
    ("LicenseRef-Proprietary", "proprietary", "NoCopying"),
)

# Applied only if no other rule matches, because many open licences begin with "All rights reserved".
FALLBACK_RULES = (
    ("LicenseRef-All-Rights-Reserved", "proprietary", "AllRightsReserved"),
)
