"""Licence detection rules: sentence patterns and the sentence sequences that identify each licence."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)

# Prefilter: every known sentence contains one of these keywords, so other sentences can skip pattern matching.
KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "endorse",
    "advertising",
    "domain",
    "under",
    "misrepresented",
    "altered",
)

_UNDER = (
    r"(?<!not )(?:licensed|released|distributed|published|available|provided|modify it) under"
    r" (?:the terms of )?(?:the |an? )?"
)
_GRANT = rf"(?:{_UNDER}|spdx license identifier |^license )"
_VERSION = r"(?:license )?(?:as published by the free software foundation )?(?:either )?(?:version |v ?)?"
_CC_BY = rf"{_GRANT}(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_SA = "(?:sa|share ?alike)"
_GPL = rf"{_GRANT}(?:gnu )?(?:general public license|gpl)"
_LGPL = rf"{_GRANT}(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"

# Regexes for the wording of public licences and their notices. They match normalised sentences: lowercase words
# and numbers separated by single spaces.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?[0-9]{4}",
    "rights_reserved": r"all rights reserved",
    "mit_name": rf"{_GRANT}(?:mit|expat)",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_condition": r"the above copyright notice and this permission notice shall be included",
    "isc_name": rf"{_GRANT}isc",
    "isc_permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "as_is": r"provided (?:\w+ ){0,8}as is (?:\w+ ){0,6}warrant(?:y|ies)",
    "no_liability": r"in no event (?:shall|will) (?:\w+ ){1,10}liable",
    "bsd2_name": rf"{_GRANT}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3_name": rf"{_GRANT}(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "zlib_marking": r"altered source versions must be plainly marked as such",
    "apache2_grant": rf"(?:{_GRANT}|licenses this file to you under the )apache (?:software )?{_VERSION}2",
    "mpl2_grant": rf"(?:{_GRANT}|subject to the terms of the )(?:mozilla public|mpl) {_VERSION}2",
    "epl2_grant": rf"{_GRANT}(?:eclipse public|epl) {_VERSION}2",
    "agpl3_grant": rf"{_GRANT}(?:gnu )?(?:affero general public license|agpl) ?{_VERSION}3",
    "lgpl2_grant": rf"{_LGPL} ?{_VERSION}2 1",
    "lgpl3_grant": rf"{_LGPL} ?{_VERSION}3",
    "gpl2_grant": rf"{_GPL} ?{_VERSION}2",
    "gpl3_grant": rf"{_GPL} ?{_VERSION}3",
    "gpl_grant": rf"{_GPL}(?! ?{_VERSION}[23]\b)",
    "or_later": r"(?<=(?:license|gpl).{0,24})or (?:at your option )?(?:any )?later",
    "cc_by_nc_nd": rf"{_CC_BY} {_NC} {_ND}",
    "cc_by_nc_sa": rf"{_CC_BY} {_NC} {_SA}",
    "cc_by_nc": rf"{_CC_BY} {_NC}(?! (?:{_ND}|{_SA})\b)",
    "cc_by_nd": rf"{_CC_BY} {_ND}",
    "cc_by_sa": rf"{_CC_BY} {_SA}",
    "cc_by": rf"{_CC_BY}(?! (?:{_NC}|{_ND}|{_SA})\b)",
    "cc_zero": rf"{_GRANT}(?:cc ?0|creative commons (?:zero|cc0))",
    "unlicense": rf"{_GRANT}unlicense|this is free and unencumbered software released into the public domain",
}


class LicenceRule(NamedTuple):
    """A licence and the consecutive sentence IDs that identify it. A `?` suffix marks an optional sentence."""

    licence: str
    category: str
    sentences: str


# Rules are applied in order and consume the sentences they match, so longer forms of a licence must come first.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    LicenceRule("BSD-3-Clause", "permissive", "bsd3_name"),
    LicenceRule(
        "BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary as_is"
    ),
    LicenceRule("BSD-2-Clause", "permissive", "bsd2_name"),
    LicenceRule(
        "MIT", "permissive", "mit_permission mit_condition as_is? no_liability?"
    ),
    LicenceRule("MIT", "permissive", "mit_name"),
    LicenceRule("ISC", "permissive", "isc_permission as_is"),
    LicenceRule("ISC", "permissive", "isc_name"),
    LicenceRule("Zlib", "permissive", "as_is no_liability zlib_permission zlib_origin"),
    LicenceRule("Apache-2.0", "permissive", "apache2_grant"),
    LicenceRule("MPL-2.0", "weak-copyleft", "mpl2_grant"),
    LicenceRule("EPL-2.0", "weak-copyleft", "epl2_grant"),
    LicenceRule("LGPL-2.1-or-later", "weak-copyleft", "lgpl2_grant or_later"),
    LicenceRule("LGPL-2.1", "weak-copyleft", "lgpl2_grant"),
    LicenceRule("LGPL-3.0-or-later", "weak-copyleft", "lgpl3_grant or_later"),
    LicenceRule("LGPL-3.0", "weak-copyleft", "lgpl3_grant"),
    LicenceRule("AGPL-3.0-or-later", "copyleft", "agpl3_grant or_later"),
    LicenceRule("AGPL-3.0", "copyleft", "agpl3_grant"),
    LicenceRule("GPL-2.0-or-later", "copyleft", "gpl2_grant or_later"),
    LicenceRule("GPL-2.0", "copyleft", "gpl2_grant"),
    LicenceRule("GPL-3.0-or-later", "copyleft", "gpl3_grant or_later"),
    LicenceRule("GPL-3.0", "copyleft", "gpl3_grant"),
    LicenceRule("GPL", "copyleft", "gpl_grant"),
    LicenceRule("CC-BY-NC-ND", "non-commercial", "cc_by_nc_nd"),
    LicenceRule("CC-BY-NC-SA", "non-commercial", "cc_by_nc_sa"),
    LicenceRule("CC-BY-NC", "non-commercial", "cc_by_nc"),
    LicenceRule("CC-BY-ND", "no-derivatives", "cc_by_nd"),
    LicenceRule("CC-BY-SA", "copyleft", "cc_by_sa"),
    LicenceRule("CC-BY", "permissive", "cc_by"),
    LicenceRule("CC0", "public-domain", "cc_zero"),
    LicenceRule("Unlicense", "public-domain", "unlicense"),
    LicenceRule("All-Rights-Reserved", "reserved", "rights_reserved"),
)
