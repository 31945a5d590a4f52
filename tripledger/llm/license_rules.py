"""Detection rules for licences and rights statements.

Patterns run on normalized text: lower-case words separated by single spaces, so "GPL-2.0+" becomes "gpl 2 0".
Each rule has a label, a keyword and a regex pattern. Every match must contain the keyword at the start of a
word, so the keyword can be used as a prefilter to skip the regex.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """How strongly a match indicates the licence terms of a text."""

    MENTION = 1
    NAME = 2
    VERSION = 3
    WORDING = 4
    TAG = 5


class Rule(NamedTuple):
    priority: Priority
    label: str
    keyword: str
    pattern: str


_LIC = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_FSF = "(?:as published by the free software foundation )?"
_OR_LATER = f"(?:of the {_LIC} )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_GPL = f"(?:gnu )?general public {_LIC}(?: gpl)?"
_LGPL = f"(?:gnu )?lesser general public {_LIC}(?: lgpl)?"
_LIBRARY_GPL = f"(?:gnu )?library general public {_LIC}"
_AGPL = f"(?:gnu )?affero general public {_LIC}(?: agpl)?"
_GFDL = f"(?:gnu )?free documentation {_LIC}"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_AI_TERMS = "(?:ai|artificial intelligence|machine learning)"
_SPDX = "spdx license identifier"

_TAG_RULES = (
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("agpl-3.0-or-later", "spdx", f"{_SPDX} agpl 3 0 or later"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only)?"),
    (
        "apache-2.0-with-llvm-exception",
        "spdx",
        f"{_SPDX} apache 2 0 with llvm exception",
    ),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc-by-4.0", "spdx", f"{_SPDX} cc by 4 0"),
    ("cc-by-sa-4.0", "spdx", f"{_SPDX} cc by sa 4 0"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    (
        "gpl-2.0-with-syscall-note",
        "spdx",
        f"{_SPDX} gpl 2 0(?: only)? with linux syscall note",
    ),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX} lgpl 2 1 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{_SPDX} lgpl 3 0 or later"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only)?"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
)

# Excerpts from licence texts and their standard notices, plus the canonical licence URLs.
_WORDING_RULES = (
    (
        "mit",
        "hereby granted",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "substantial portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "isc",
        "without fee",
        "(?:and or|and) distribute this software for any purpose with or without fee",
    ),
    (
        "bsd",
        "binary forms",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse or promote",
        "may be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising materials",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "in compliance with",
        f"you may not use this file except in compliance with the {_LIC}",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation(?: asf)? under one or more contributor",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {_LIC} v 2 0",
    ),
    (
        "mpl-1.1",
        "mozilla",
        f"the contents of this file are subject to the mozilla public {_LIC} {_VERSION_PREFIX}1 1",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "hereby granted",
        "hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0",
        "waived all",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc0",
        "dedicated all",
        "dedicated all copyright and related and neighbou?ring rights to this software",
    ),
    (
        "postgresql",
        "without fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "ofl",
        "font software",
        "neither the font software nor any of its individual components",
    ),
    ("json", "not evil", "the software shall be used for good not evil"),
    ("beerware", "a beer", "you can buy me a beer in return"),
    (
        "fsfap",
        "without royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy (?:distribute and modify|and or distribute) it",
    ),
    ("ncsa", "deal with the", "to deal with the software without restriction"),
    (
        "curl",
        "advertising",
        "the name of a copyright holder shall not be used in advertising",
    ),
    (
        "cc-by",
        "unrestricted use",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    ("gutenberg", "anyone anywhere", "this ebook is for the use of anyone anywhere"),
    (
        "us-government-work",
        "government",
        "is a work of the (?:u s|us|united states) (?:federal )?government",
    ),
    (
        "classroom-use",
        "hard copies",
        "permission to make digital or hard copies of (?:all or part|part or all) of",
    ),
    (
        "proprietary",
        "no part of",
        "no part of this (?:book|publication|work|document|website) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "unauthori",
        "unauthori[sz]ed (?:copying|reproduction) (?:[^ ]+ ){0,8}is strictly prohibited",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl-2.0", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu org", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu org", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu org", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("unlicense", "unlicense", "unlicense org"),
)

_VERSION_RULES = (
    (
        "agpl-3.0-or-later",
        "affero",
        f"{_AGPL} {_FSF}(?:either )?{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("agpl-3.0", "affero", f"{_AGPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"agpl ?{_VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"{_LGPL} {_FSF}(?:either )?{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"{_LGPL} {_FSF}(?:either )?{_VERSION_PREFIX}2 1 {_OR_LATER}",
    ),
    ("lgpl-3.0", "lesser", f"{_LGPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lesser", f"{_LGPL} {_FSF}{_VERSION_PREFIX}2 1"),
    (
        "lgpl-2.0",
        "library general",
        f"{_LIBRARY_GPL} {_FSF}(?:either )?{_VERSION_PREFIX}2(?: 0)?(?: {_OR_LATER})?",
    ),
    ("lgpl-3.0", "lgpl", f"lgpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgpl", f"lgpl ?{_VERSION_PREFIX}2 1"),
    (
        "gpl-2.0-with-classpath",
        "classpath",
        f"(?:{_GPL} |gpl ?){_VERSION_PREFIX}2(?: 0)? with (?:the )?classpath exception",
    ),
    (
        "gpl-3.0-or-later",
        "general public",
        f"{_GPL} {_FSF}(?:either )?{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "general public",
        f"{_GPL} {_FSF}(?:either )?{_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-1.0-or-later",
        "general public",
        f"{_GPL} {_FSF}(?:either )?{_VERSION_PREFIX}1(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3.0",
        "general public",
        f"{_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?|version 3 of the {_GPL}",
    ),
    (
        "gpl-2.0",
        "general public",
        f"{_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)?|version 2 of the {_GPL}",
    ),
    ("gpl-3.0-or-later", "gpl", f"gpl ?{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-2.0-or-later", "gpl", f"gpl ?{_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    ("gpl-3.0", "gpl", f"gpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", "gpl", f"gpl ?{_VERSION_PREFIX}2(?: 0)?"),
    ("gfdl-1.3", "free documentation", f"{_GFDL} {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", "free documentation", f"{_GFDL} {_VERSION_PREFIX}1 2"),
    ("apache-2.0", "apache", f"apache (?:software )?{_LIC} {_VERSION_PREFIX}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LIC}d?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LIC} {_VERSION_PREFIX}1 1"),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd {_LIC}",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd {_LIC}",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LIC}",
    ),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    ("mit-0", "mit no", f"mit no attribution(?: {_LIC})?"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LIC}(?: mpl)? {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LIC}(?: mpl)? {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", f"mpl ?{_VERSION_PREFIX}2 0"),
    ("mpl-1.1", "mpl", f"mpl ?{_VERSION_PREFIX}1 1"),
    ("epl-2.0", "eclipse", f"eclipse public {_LIC}(?: epl)? {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LIC}(?: epl)? {_VERSION_PREFIX}1(?: 0)?"),
    (
        "cddl-1.1",
        "common development",
        f"common development and distribution {_LIC}(?: cddl)? {_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.0",
        "common development",
        f"common development and distribution {_LIC}(?: cddl)? {_VERSION_PREFIX}1 0",
    ),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("artistic-2.0", "artistic", f"artistic {_LIC} {_VERSION_PREFIX}2(?: 0)?"),
    ("artistic-1.0", "artistic", f"artistic {_LIC} {_VERSION_PREFIX}1(?: 0)?"),
    (
        "afl-3.0",
        "academic free",
        f"academic free {_LIC}(?: afl)? {_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "osl-3.0",
        "open software",
        f"open software {_LIC}(?: osl)? {_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "ecl-2.0",
        "educational community",
        f"educational community {_LIC} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("bsl-1.0", "boost", f"boost software {_LIC}(?: {_VERSION_PREFIX}1 0)?"),
    (
        "busl-1.1",
        "business source",
        f"business source {_LIC}(?: {_VERSION_PREFIX}1 1)?",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LIC} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "ofl-1.1",
        "open font",
        f"(?:sil )?open font {_LIC}(?: ofl)? {_VERSION_PREFIX}1 1",
    ),
    (
        "lppl-1.3",
        "latex",
        f"latex project public {_LIC} (?:either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    (
        "php-3.01",
        "php",
        f"php {_LIC} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LIC}",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LIC} )?{_VERSION_PREFIX}2 1"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LIC}) {_VERSION_PREFIX}2",
    ),
    ("ogl-3.0", "open government", f"open government {_LIC} {_VERSION_PREFIX}3(?: 0)?"),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        f"datenlizenz deutschland (?:– )?namensnennung (?:– )?{_VERSION_PREFIX}2 0",
    ),
    ("cc-by-nc-nd-4.0", "cc by", "cc by nc nd 4 0"),
    ("cc-by-nc-nd-3.0", "cc by", "cc by nc nd 3 0"),
    ("cc-by-nc-sa-4.0", "cc by", "cc by nc sa 4 0"),
    ("cc-by-nc-sa-3.0", "cc by", "cc by nc sa 3 0"),
    ("cc-by-nc-4.0", "cc by", "cc by nc 4 0"),
    ("cc-by-nc-3.0", "cc by", "cc by nc 3 0"),
    ("cc-by-nd-4.0", "cc by", "cc by nd 4 0"),
    ("cc-by-nd-3.0", "cc by", "cc by nd 3 0"),
    ("cc-by-sa-4.0", "cc by", "cc by sa 4 0"),
    ("cc-by-sa-3.0", "cc by", "cc by sa 3 0"),
    ("cc-by-sa-2.0", "cc by", "cc by sa 2 0"),
    ("cc-by-4.0", "cc by", "cc by 4 0"),
    ("cc-by-3.0", "cc by", "cc by 3 0"),
    ("cc-by-2.0", "cc by", "cc by 2 0"),
    ("cc-by-nc-nd-4.0", _CC, f"{_CC} {_NC} {_ND} 4 0"),
    ("cc-by-nc-nd-3.0", _CC, f"{_CC} {_NC} {_ND} 3 0"),
    ("cc-by-nc-sa-4.0", _CC, f"{_CC} {_NC} {_SA} 4 0"),
    ("cc-by-nc-sa-3.0", _CC, f"{_CC} {_NC} {_SA} 3 0"),
    ("cc-by-nc-4.0", _CC, f"{_CC} {_NC} 4 0"),
    ("cc-by-nc-3.0", _CC, f"{_CC} {_NC} 3 0"),
    ("cc-by-nd-4.0", _CC, f"{_CC} {_ND} 4 0"),
    ("cc-by-sa-4.0", _CC, f"{_CC} {_SA} (?:{_LIC} )?4 0"),
    ("cc-by-sa-3.0", _CC, f"{_CC} {_SA} (?:{_LIC} )?3 0"),
    ("cc-by-4.0", _CC, f"{_CC} (?:{_LIC} )?4 0"),
    ("cc-by-3.0", _CC, f"{_CC} (?:{_LIC} )?3 0"),
    ("cc0", "cc0", "cc0 1 0(?: universal)?"),
)

_NAME_RULES = (
    ("agpl", "affero", _AGPL),
    ("lgpl", "lesser", f"{_LGPL}|lesser gnu (?:general )?public {_LIC}"),
    ("lgpl", "library general", _LIBRARY_GPL),
    ("gfdl", "free documentation", _GFDL),
    ("gpl", "gnu", f"gnu gpl|gnu general public licence|gnu public {_LIC}"),
    ("gpl", "publique", "licence publique générale gnu"),
    ("gpl", "licencia", "licencia pública general (?:de )?gnu"),
    (
        "apache",
        "apache",
        f"apache software {_LIC}|apache licence|apache lizenz|licen(?:ce|cia) apache",
    ),
    ("mit", "mit li", "mit (?:licence|licensed|lizenz)"),
    ("mit", "licen", "licen(?:ce|cia|za|ça) mit|licensed under (?:the )?mit"),
    ("mit", "expat", f"expat {_LIC}"),
    ("x11", "x11", f"(?:mit )?x11 {_LIC}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LIC}d?"),
    ("isc", "isc", f"isc {_LIC}"),
    ("mpl", "mozilla", f"mozilla public {_LIC}"),
    ("npl", "netscape", f"netscape public {_LIC}"),
    ("epl", "eclipse", f"eclipse public {_LIC}"),
    ("edl", "eclipse", f"eclipse distribution {_LIC}"),
    ("cpl", "common public", f"common public {_LIC}"),
    ("cpal", "common public", f"common public attribution {_LIC}"),
    ("cddl", "common development", f"common development and distribution {_LIC}"),
    ("eupl", "european union", f"european union public {_LIC}"),
    ("artistic", "perl", f"perl artistic {_LIC}|under the same terms as perl itself"),
    ("afl", "academic free", f"academic free {_LIC}"),
    ("osl", "open software", f"open software {_LIC}"),
    ("ms-pl", "microsoft", f"microsoft public {_LIC}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LIC}"),
    ("apsl", "apple", f"apple public source {_LIC}"),
    ("ipl", "ibm", f"ibm public {_LIC}"),
    ("qpl", "q public", f"q public {_LIC}"),
    ("zpl", "zope", f"zope public {_LIC}"),
    ("upl", "universal permissive", f"universal permissive {_LIC}"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa open source {_LIC}"),
    ("psf", "python", f"python software foundation {_LIC}"),
    ("ruby", "ruby", f"ruby s? ?{_LIC}|under the same terms as ruby"),
    ("postgresql", "postgresql", f"postgresql {_LIC}"),
    ("openssl", "openssl", f"openssl {_LIC}"),
    ("openldap", "openldap", f"openldap public {_LIC}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LIC}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LIC}(?: agreement)?"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LIC}",
    ),
    ("lppl", "latex", f"latex project public {_LIC}"),
    ("ofl", "open font", f"(?:sil )?open font {_LIC}"),
    ("blueoak", "blue oak", f"blue oak model {_LIC}"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("unlicense", "unlicense", "the unlicense"),
    ("sspl", "server side", f"server side public {_LIC}"),
    ("commons-clause", "commons clause", f"commons clause {_LIC} condition"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("hippocratic", "hippocratic", f"hippocratic {_LIC}"),
    ("openrail", "open", f"(?:creativeml |bigscience )?open ?rail (?:m )?{_LIC}"),
    ("odbl", "open database", f"open database {_LIC}"),
    ("odc-by", "open data commons", f"open data commons attribution {_LIC}"),
    ("pddl", "public domain", f"public domain dedication and {_LIC}"),
    (
        "cdla-permissive",
        "community data",
        f"community data {_LIC} agreement (?:– )?permissive",
    ),
    (
        "cdla-sharing",
        "community data",
        f"community data {_LIC} agreement (?:– )?sharing",
    ),
    ("ogl", "open government", f"open government {_LIC}"),
    ("etalab", "licence ouverte", "licence ouverte(?: open licence)?"),
    ("free-art", "art li", f"free art {_LIC}|licence art libre"),
    ("open-publication", "open publication", f"open publication {_LIC}"),
    ("open-game", "open gam", f"open gam(?:e|ing) {_LIC}"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa"),
    ("cc-by-nc", "cc by", "cc by nc"),
    ("cc-by-nd", "cc by", "cc by nd"),
    ("cc-by-sa", "cc by", "cc by sa"),
    ("cc-by-nc-nd", _CC, f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", _CC, f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc", _CC, f"{_CC} {_NC}"),
    ("cc-by-nd", _CC, f"{_CC} {_ND}"),
    ("cc-by-sa", _CC, f"{_CC} {_SA}"),
    ("cc-by", _CC, _CC),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung (?:– )?weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung (?:– )?nicht ?kommerziell"),
    (
        "cc-by-sa",
        "partage dans",
        "(?:attribution|paternité) partage dans les mêmes conditions",
    ),
    ("cc-by-sa", "compartir", "(?:atribución|reconocimiento) compartir ?igual"),
    ("cc0", "creative commons", "creative commons (?:zero|cc0)"),
    (
        "public-domain",
        "public domain",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("all-rights-reserved", "rechte", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "rechten", "alle rechten voorbehouden"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("eula", "end user", f"end user {_LIC} agreement"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "no-redistribution",
        "not ",
        "(?:do not|may not be|not for) redistribut(?:e|ed|ion)",
    ),
    (
        "no-ai-training",
        "not be used",
        f"not be used (?:to train|for training) {_AI_TERMS}",
    ),
    ("no-data-mining", "data mining", "including those for text and data mining"),
)

# Maps the usual names of the four most common licences to their labels.
COMMON_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_MENTION_RULES = (
    *((label, phrase, phrase) for phrase, label in COMMON_PHRASES.items()),
    ("gpl", "gpl", "gpl(?:ed)?"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("odbl", "odbl", "odbl"),
    ("cecill", "cecill", "cecill"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0", "cc0"),
    ("creative-commons", "creative commons", "creative commons"),
    ("creative-commons", "rights reserved", "some rights reserved"),
    ("public-domain", "public domain", "public domain"),
    ("copyright-notice", "copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
    ("copyright-notice", "©", r"© ?(?:19|20)\d\d"),
)

_RULES_BY_PRIORITY = {
    Priority.TAG: _TAG_RULES,
    Priority.WORDING: _WORDING_RULES,
    Priority.VERSION: _VERSION_RULES,
    Priority.NAME: _NAME_RULES,
    Priority.MENTION: _MENTION_RULES,
}
RULES = tuple(
    Rule(priority, *rule)
    for priority, rules in _RULES_BY_PRIORITY.items()
    for rule in rules
)
