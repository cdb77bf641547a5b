"""Licence detection rules, in order of precedence.

Each pattern is a regular expression over lower-case words separated by single spaces, so "GPL-2.0+"
is normalized to ``gpl 2 0``. ``_`` matches any single word. A rule is evaluated only on texts that
contain one of its keywords as a whole word, so every text that the pattern matches must contain one.
Labels are lower-case SPDX identifiers if the pattern identifies the version, and family names otherwise.
"""

from __future__ import annotations

from typing import NamedTuple

# Rule priorities, also used as detection confidence in percent: verbatim licence text, a URL or
# standard notice, a name with a version, a name alone, and a general statement.
WORDING = 100
NOTICE = 90
VERSIONED = 80
NAME = 60
STATEMENT = 30


class Rule(NamedTuple):
    priority: int
    label: str
    keywords: list[str]
    pattern: str


def _build_rules(priority: int, *entries: tuple[str, str, str]) -> tuple[Rule, ...]:
    return tuple(
        Rule(priority, label, keywords.split(), pattern)
        for label, keywords, pattern in entries
    )


def _version_pattern(major: int, minor: int = 0) -> str:
    """Build a pattern matching common spellings of a version. A minor version of 0 is optional."""
    return f"(version |ver |v |v)?{major}" + (f" {minor}" if minor else "( 0)?")


_LICENSE = "licen[sc]e"
_V1 = _version_pattern(1)
_V2 = _version_pattern(2)
_V3 = _version_pattern(3)
_GPL = f"(gnu )?general public {_LICENSE}"
_LGPL = f"(gnu )?(lesser|library) general public {_LICENSE}"
_AGPL = f"(gnu )?affero general public {_LICENSE}"
_BY_FSF = "as published by the free software foundation( inc)?( either)?"
_OR_LATER = (
    f"(of the {_LICENSE} )?or (at your option )?(any )?(later|newer|higher)( version)?"
)
_CC = "(creative commons|cc) attribution"
_CC_SITE = "creativecommons org licenses"
_NC = "(noncommercial|non commercial)"
_SA = "(sharealike|share alike)"
_ND = "(no |no)deriv(s|atives|ative works)"
_OSI = "opensource org licenses?"

# Four basic phrases that reports count separately, even when they occur inside a longer match.
BASE_RULES = _build_rules(
    NAME,
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
)

_WORDING_RULES = _build_rules(
    WORDING,
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "ofl-1.1",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of the font",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "notice shall be included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "software for any purpose with or without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "(may|may not) be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any (_ ){1,2}patent rights are granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "applicable",
        "unless required by applicable law or agreed to in writing software distributed",
    ),
    ("agpl-3.0", "affero", f"{_AGPL} is a free copyleft {_LICENSE}"),
    ("gpl-3.0", "copyleft", f"{_GPL} is a free copyleft {_LICENSE}"),
    (
        "gpl",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "lgpl-3.0",
        "incorporates",
        f"{_LGPL} incorporates the terms and conditions of version 3",
    ),
    (
        "lgpl-2.1",
        "designated",
        f"{_LGPL} applies to some specially designated software packages",
    ),
    ("gfdl", "invariant", "with no invariant sections (with )?no front cover texts"),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {_LICENSE} {_V2}",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "eclipse",
        f"the accompanying program is provided under the terms of this eclipse public {_LICENSE}",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("libpng", "png", "the png reference library is supplied"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "(has|have) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "artistic",
        "artistic",
        "maintains some (semblance of )?artistic control over the development",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy (me|us) a beer in return",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    (
        "psf-2.0",
        "python",
        f"this {_LICENSE} agreement is between the python software foundation",
    ),
    ("php", "php", "this product includes php( software)? freely available from"),
    ("ms-pl", "governs", f"this {_LICENSE} governs use of the accompanying software"),
    (
        "commons-clause",
        "sell",
        f"the {_LICENSE} does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "busl-1.1",
        "anniversary",
        "effective on the change date or the fourth anniversary",
    ),
)

_NOTICE_RULES = _build_rules(
    NOTICE,
    ("agpl-3.0-or-later", "affero", f"{_AGPL} ({_BY_FSF} )?{_V3} {_OR_LATER}"),
    ("lgpl-3.0-or-later", "lesser library", f"{_LGPL} ({_BY_FSF} )?{_V3} {_OR_LATER}"),
    (
        "lgpl-2.1-or-later",
        "lesser library",
        f"{_LGPL} ({_BY_FSF} )?{_version_pattern(2, 1)} {_OR_LATER}",
    ),
    ("lgpl-2.0-or-later", "lesser library", f"{_LGPL} ({_BY_FSF} )?{_V2} {_OR_LATER}"),
    ("gpl-3.0-or-later", "license licence", f"{_GPL} ({_BY_FSF} )?{_V3} {_OR_LATER}"),
    ("gpl-2.0-or-later", "license licence", f"{_GPL} ({_BY_FSF} )?{_V2} {_OR_LATER}"),
    ("gpl-1.0-or-later", "license licence", f"{_GPL} ({_BY_FSF} )?{_V1} {_OR_LATER}"),
    ("agpl-3.0-or-later", "agpl agplv3", f"(agpl {_V3}|agplv3) {_OR_LATER}"),
    ("lgpl-3.0-or-later", "lgpl lgplv3", f"(lgpl {_V3}|lgplv3) {_OR_LATER}"),
    (
        "lgpl-2.1-or-later",
        "lgpl lgplv2",
        f"(lgpl {_version_pattern(2, 1)}|lgplv2 1) {_OR_LATER}",
    ),
    ("gpl-3.0-or-later", "gpl gplv3", f"(gpl {_V3}|gplv3) {_OR_LATER}"),
    ("gpl-2.0-or-later", "gpl gplv2", f"(gpl {_V2}|gplv2) {_OR_LATER}"),
    ("agpl-3.0", "agpl", "gnu org licenses agpl( 3 0)?"),
    ("lgpl-3.0", "lgpl", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "lgpl", "gnu org licenses (old licenses )?lgpl 2 1"),
    ("gpl-3.0", "gpl", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gpl", "gnu org licenses (old licenses )?gpl 2 0"),
    ("gfdl", "fdl", "gnu org (licenses|copyleft) fdl"),
    ("apache-2.0", "apache", f"licen[sc]ed under (the )?apache {_LICENSE} {_V2}"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation( asf)? under one or more contributor",
    ),
    ("mit", "opensource", f"{_OSI} mit( license)?"),
    ("mit", "spdx", "spdx license identifier mit"),
    ("mit", "governed", f"is governed by an? mit style {_LICENSE}"),
    ("bsd", "governed", f"is governed by a bsd style {_LICENSE}"),
    ("bsd-3-clause", "opensource", f"{_OSI} bsd 3 clause"),
    ("bsd-2-clause", "opensource", f"{_OSI} bsd 2 clause"),
    ("isc", "isc", f"({_OSI}|spdx license identifier) isc"),
    ("zlib", "zlib", f"({_OSI}|spdx license identifier) zlib"),
    ("unlicense", "unlicense", "unlicense org|spdx license identifier unlicense"),
    ("mpl-2.0", "mozilla", "mozilla org (en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("ofl", "ofl", "scripts sil org ofl"),
    ("lppl", "lppl", "latex project org lppl"),
    (
        "artistic-or-gpl",
        "perl",
        "under the same terms as (the )?perl( 5)?( programming language system)? itself",
    ),
    ("ruby", "ruby", f"under the same (terms|{_LICENSE}) as ruby"),
    ("cc-by-nc-nd-4.0", "creativecommons", f"{_CC_SITE} by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "creativecommons", f"{_CC_SITE} by nc sa 4 0"),
    ("cc-by-nc-4.0", "creativecommons", f"{_CC_SITE} by nc 4 0"),
    ("cc-by-nd-4.0", "creativecommons", f"{_CC_SITE} by nd 4 0"),
    ("cc-by-sa-4.0", "creativecommons", f"{_CC_SITE} by sa 4 0"),
    ("cc-by-4.0", "creativecommons", f"{_CC_SITE} by 4 0"),
    ("cc-by-sa-3.0", "creativecommons", f"{_CC_SITE} by sa 3 0"),
    ("cc-by-3.0", "creativecommons", f"{_CC_SITE} by 3 0"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by nc nd"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero( 1 0)?"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark( 1 0)?"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
)

_VERSIONED_RULES = _build_rules(
    VERSIONED,
    ("agpl-3.0", "affero", f"{_AGPL} ({_BY_FSF} )?{_V3}"),
    ("lgpl-3.0", "lesser library", f"{_LGPL} ({_BY_FSF} )?{_V3}"),
    ("lgpl-2.1", "lesser library", f"{_LGPL} ({_BY_FSF} )?{_version_pattern(2, 1)}"),
    ("lgpl-2.0", "lesser library", f"{_LGPL} ({_BY_FSF} )?{_V2}"),
    (
        "gpl-3.0",
        "license licence",
        f"{_GPL} ({_BY_FSF} )?{_V3}|version 3 of the {_GPL}",
    ),
    (
        "gpl-2.0",
        "license licence",
        f"{_GPL} ({_BY_FSF} )?{_V2}|version 2 of the {_GPL}",
    ),
    ("gpl-1.0", "license licence", f"{_GPL} version 1"),
    ("agpl-3.0", "agpl agpl3 agplv3", f"(gnu )?(agpl {_V3}|agplv?3)"),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", f"(gnu )?(lgpl {_V3}|lgplv?3)"),
    (
        "lgpl-2.1",
        "lgpl lgpl2 lgplv2",
        f"(gnu )?(lgpl {_version_pattern(2, 1)}|lgplv?2 1)",
    ),
    ("lgpl-2.0", "lgpl lgpl2 lgplv2", f"(gnu )?(lgpl {_V2}|lgplv?2)"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"(gnu )?(gpl {_V3}|gplv?3)"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"(gnu )?(gpl {_V2}|gplv?2)"),
    (
        "gfdl-1.3",
        "gnu gfdl",
        f"(gnu free documentation {_LICENSE}|gfdl) {_version_pattern(1, 3)}",
    ),
    (
        "gfdl-1.2",
        "gnu gfdl",
        f"(gnu free documentation {_LICENSE}|gfdl) {_version_pattern(1, 2)}",
    ),
    (
        "gfdl-1.1",
        "gnu gfdl",
        f"(gnu free documentation {_LICENSE}|gfdl) {_version_pattern(1, 1)}",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (software )?{_LICENSE} {_V2}|apache {_V2} {_LICENSE}d?",
    ),
    ("apache-2.0", "apache", f"({_LICENSE}|identifier|under|under the) apache 2 0"),
    ("apache-1.1", "apache", f"apache (software )?{_LICENSE} {_version_pattern(1, 1)}"),
    (
        "mit-0",
        "attribution identifier",
        "mit no attribution|spdx license identifier mit 0",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"(bsd 4 clause|(4|four) clause bsd)( {_LICENSE})?|original bsd {_LICENSE}",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(bsd 3 clause|(3|three) clause bsd)( {_LICENSE})?|(new|revised|modified) bsd {_LICENSE}",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"(bsd 2 clause|(2|two) clause bsd)( {_LICENSE})?|simplified bsd {_LICENSE}",
    ),
    ("0bsd", "bsd 0bsd", f"(0bsd|bsd zero clause|zero clause bsd)( {_LICENSE})?"),
    ("mpl-2.0", "mozilla mpl", f"mozilla public {_LICENSE} {_V2}|mpl v?2 0"),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(mozilla public {_LICENSE}|mpl) {_version_pattern(1, 1)}",
    ),
    ("epl-2.0", "eclipse epl", f"eclipse public {_LICENSE} {_V2}|epl v?2 0"),
    ("epl-1.0", "eclipse epl", f"eclipse public {_LICENSE} {_V1}|epl v?1 0"),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(common development and distribution {_LICENSE}|cddl) {_version_pattern(1, 1)}",
    ),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(common development and distribution {_LICENSE}|cddl) {_V1}",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(european union public {_LICENSE}|eupl) {_version_pattern(1, 2)}",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(european union public {_LICENSE}|eupl) {_version_pattern(1, 1)}",
    ),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_V2}|artistic 2 0"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_V1}|artistic 1 0"),
    ("afl-3.0", "academic afl", f"academic free {_LICENSE} {_V3}|afl 3 0"),
    ("osl-3.0", "license licence osl", f"open software {_LICENSE} {_V3}|osl 3 0"),
    ("ecl-2.0", "educational", f"educational community {_LICENSE} {_V2}"),
    ("cpl-1.0", "license licence", f"common public {_LICENSE}( {_V1})?"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}( {_V1})?"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}( {_V1})?"),
    ("zpl-2.1", "zope", f"zope public {_LICENSE} {_version_pattern(2, 1)}"),
    ("apsl-2.0", "apple", f"apple public source {_LICENSE} {_V2}"),
    (
        "lppl-1.3c",
        "latex lppl",
        f"(latex project public {_LICENSE}|lppl) (either )?(version |v)?1 3c?",
    ),
    (
        "ofl-1.1",
        "font ofl",
        f"((sil )?open font {_LICENSE}|ofl) {_version_pattern(1, 1)}",
    ),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} (version |v)?3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}( {_V2})?"),
    ("cecill-2.1", "cecill", f"cecill ({_LICENSE} )?{_version_pattern(2, 1)}"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"(mulan psl|mulanpsl|mulan permissive software {_LICENSE}) {_V2}",
    ),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("sspl-1.0", "server sspl", f"server side public {_LICENSE}|sspl {_V1}"),
    ("busl-1.1", "license licence busl", f"business source {_LICENSE}|busl 1 1"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_V2}"),
    ("polyform-noncommercial-1.0.0", "polyform", f"polyform {_NC}"),
    ("polyform-small-business-1.0.0", "polyform", "polyform small business"),
    ("cc-by-nc-nd-4.0", "cc commons", f"(cc by nc nd|{_CC} {_NC} {_ND}) 4 0"),
    ("cc-by-nc-sa-4.0", "cc commons", f"(cc by nc sa|{_CC} {_NC} {_SA}) 4 0"),
    ("cc-by-nc-4.0", "cc commons", f"(cc by nc|{_CC} {_NC}) 4 0"),
    ("cc-by-nd-4.0", "cc commons", f"(cc by nd|{_CC} {_ND}) 4 0"),
    ("cc-by-sa-4.0", "cc commons", f"(cc by sa|{_CC} {_SA}) 4 0"),
    ("cc-by-4.0", "cc commons", f"(cc by|{_CC}) 4 0"),
    ("cc-by-nc-nd-3.0", "cc commons", f"(cc by nc nd|{_CC} {_NC} {_ND}) 3 0"),
    ("cc-by-nc-sa-3.0", "cc commons", f"(cc by nc sa|{_CC} {_NC} {_SA}) 3 0"),
    ("cc-by-nc-3.0", "cc commons", f"(cc by nc|{_CC} {_NC}) 3 0"),
    ("cc-by-nd-3.0", "cc commons", f"(cc by nd|{_CC} {_ND}) 3 0"),
    ("cc-by-sa-3.0", "cc commons", f"(cc by sa|{_CC} {_SA}) 3 0"),
    ("cc-by-3.0", "cc commons", f"(cc by|{_CC}) 3 0"),
    ("cc-by-sa-2.5", "cc commons", f"(cc by sa|{_CC} {_SA}) 2 5"),
    ("cc-by-2.5", "cc commons", f"(cc by|{_CC}) 2 5"),
    ("cc-by-sa-2.0", "cc commons", f"(cc by sa|{_CC} {_SA}) 2 0"),
    ("cc-by-2.0", "cc commons", f"(cc by|{_CC}) 2 0"),
    (
        "cc0-1.0",
        "cc0 commons",
        "(cc0|creative commons zero)( v?1 0)?( universal)?( public domain dedication)?",
    ),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication and {_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(community data {_LICENSE} agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", f"(community data {_LICENSE} agreement|cdla) sharing"),
    ("ogl-uk-3.0", "license licence", f"open government {_LICENSE} {_V3}"),
    ("ogl-canada-2.0", "canada", f"open government {_LICENSE} canada"),
    ("etalab-2.0", "ouverte etalab", f"(licence ouverte|etalab) {_V2}"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland (_ )?namensnennung"),
)

_NAME_RULES = _build_rules(
    NAME,
    ("agpl", "affero agpl", f"{_AGPL}|(gnu )?agpl|affero gpl"),
    ("lgpl", "lesser library lgpl", f"{_LGPL}|(gnu )?lgpl|lesser gpl"),
    ("gpl", "licence gpl", "gnu general public licence|(gnu )?gpl"),
    ("gpl", "gnu", "licence publique générale gnu|licencia pública general (de )?gnu"),
    ("gfdl", "gnu gfdl", f"gnu free documentation {_LICENSE}|gfdl|gnu fdl"),
    ("classpath-exception-2.0", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    (
        "apache",
        "apache",
        f"apache (licence|licensed|lizenz|software {_LICENSE})|licen(ce|cia) apache",
    ),
    ("mit", "licence licensed licencia", "mit (licence|licensed)|licen(ce|cia) mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("bsd", "bsd freebsd", f"(free)?bsd (style |like )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("zlib", "zlib", f"zlib (libpng )?{_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("spl-1.0", "license licence", f"sun public {_LICENSE}"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {_LICENSE}|cddl",
    ),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl"),
    ("cecill", "cecill", "cecill"),
    (
        "artistic",
        "artistic",
        f"(perl|clarified) artistic {_LICENSE}|terms of the artistic {_LICENSE}",
    ),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"(sil )?open font {_LICENSE}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (public )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("w3c", "w3c", f"w3c (software|document) (and document )?(notice and )?{_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail rail", "openrail|open rail m"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "the unlicense"),
    ("ogl", "license licence", f"open government {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("lal", "license licence", f"free art {_LICENSE}|licence art libre"),
    ("cc-by-nc-nd", "cc commons", f"cc by nc nd|{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc commons", f"cc by nc sa|{_CC} {_NC} {_SA}"),
    ("cc-by-nc", "cc commons", f"cc by nc|{_CC} {_NC}"),
    ("cc-by-nd", "cc commons", f"cc by nd|{_CC} {_ND}"),
    ("cc-by-sa", "cc commons", f"cc by sa|{_CC} {_SA}"),
    ("cc-by", "cc commons", _CC),
)

_STATEMENT_RULES = _build_rules(
    STATEMENT,
    ("creative-commons", "commons", "creative commons"),
    (
        "public-domain",
        "domain",
        "(released|placed|dedicated) (in|into|to) the public domain|public domain mark",
    ),
    ("public-domain", "reserved", "no rights reserved"),
    ("all-rights-reserved", "reserved", "all rights (are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (copying|reproduction|distribution) (_ ){0,10}prohibited",
    ),
    ("proprietary", "reproduced", "no part of this (_ ){1,3}may be reproduced"),
    (
        "proprietary",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (_ ){{0,3}}{_NC} (use|purposes) only",
    ),
    ("research-only", "purposes", "for (academic|research|educational) purposes only"),
    (
        "no-model-training",
        "train training",
        "may not be used (to train|for training) (ai|machine learning)",
    ),
)

RULES = (
    _WORDING_RULES
    + _NOTICE_RULES
    + _VERSIONED_RULES
    + BASE_RULES
    + _NAME_RULES
    + _STATEMENT_RULES
)
