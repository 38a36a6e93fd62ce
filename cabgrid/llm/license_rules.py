"""Signatures for detecting licences and other terms of use.

A signature is a regular expression over lowercase words separated by single spaces, so "GPL-2.0"
is normalized to `gpl 2 0`. Angle brackets mark one required keyword, which acts as a prefilter:
the regex runs only on texts that contain it. `{L}` expands to both spellings of "licence", and
`{V}` to an optional version prefix. Labels follow SPDX identifiers where available.
"""

LICENCE = "licen[cs]e"
VERSION = "(?:(?:either )?version |ver |v ?)?"

# The four phrases that are always reported, even within a longer match.
BASE = {
    "gpl": ["<gnu> general public license"],
    "apache": ["<apache> license"],
    "cc-by": ["<cc> by"],
    "mit": ["<mit> license"],
}

# Statements that a licence does not apply.
DENIALS = {
    "disclaimed": [
        "<not> (?:{L}d|released|distributed|available|covered) (?:under|by) (?:the |an? )?"
        "(?:gnu )?(?:[al]?gpl|general public {L}|mit|bsd|apache|mpl|cc by|creative commons)",
        "no <longer> (?:{L}d|released|distributed|available) under (?:the |an? )?"
        "(?:gnu )?(?:[al]?gpl|general public {L}|mit|bsd|apache|mpl|cc by|creative commons)",
        "not in the public <domain>",
    ],
}

# Excerpts from a licence's full text or its standard notice.
WORDINGS = {
    "0bsd": [
        "this software for any purpose with or without fee is <hereby> granted the software"
    ],
    "agpl-3.0": [
        "specifically designed to ensure <cooperation> with the community in the case of network",
        "all users interacting with it <remotely> through a computer network",
    ],
    "apache-1.1": [
        "this product includes software developed by the <apache> software foundation"
    ],
    "apache-2.0": [
        "{L}d to the apache software foundation <asf> under one or more contributor {L} agreements",
        "terms and conditions for use <reproduction> and distribution",
    ],
    "artistic": ["maintains some <semblance> of artistic control over the development"],
    "beerware": [
        "you think this stuff is worth it you can buy (?:me|us) a <beer> in return"
    ],
    "bsd": [
        "<redistribution> and use in source and binary forms with or without modification are",
        "<redistributions> of source code must retain the above copyright notice",
    ],
    "bsd-3-clause": [
        "be used to <endorse> or promote products derived from this software without specific prior"
    ],
    "bsd-4-clause": [
        "all <advertising> materials mentioning features or use of this software"
    ],
    "bsl-1.0": [
        "solely in the form of machine <executable> object code generated by a source"
    ],
    "busl-1.1": [
        "effective on the change date or the fourth <anniversary> of the first publicly"
    ],
    "cc0-1.0": [
        "has <waived> all copyright and related or neighbou?ring rights to",
        "<affirmer> hereby overtly fully permanently irrevocably and unconditionally waives",
    ],
    "commons-clause": ["does not <grant> to you the right to sell the software"],
    "elastic-2.0": [
        "provide the software to third parties as a <hosted> or managed service"
    ],
    "epl": [
        "the accompanying program is provided under the terms of this <eclipse> public {L}"
    ],
    "fsfap": [
        "with or without modification are permitted in any medium without <royalty> provided the"
    ],
    "fsful": ["the free software foundation gives <unlimited> permission to copy"],
    "gfdl": [
        "with no <invariant> sections no front cover texts and no back cover texts"
    ],
    "gpl": [
        "everyone is permitted to copy and distribute <verbatim> copies of this {L} document"
    ],
    "gpl-2.0": [
        "the {L}s for most software are designed to take away your <freedom> to share"
    ],
    "gpl-3.0": [
        "is a free <copyleft> {L} for software and other kinds of works the {L}s for most"
    ],
    "hpnd": [
        "distribute (?:and sell )?this software and its documentation for any purpose "
        "(?:and without fee is hereby|is hereby) <granted>"
    ],
    "ijg": ["based in part on the work of the independent <jpeg> group"],
    "isc": [
        "for any purpose with or without fee is <hereby> granted provided that the above"
    ],
    "json": ["the software shall be used for good not <evil>"],
    "lgpl-2.1": [
        "applies to some specially <designated> software packages typically libraries"
    ],
    "lppl": ["this work has the <lppl> maintenance status"],
    "mit": [
        "permission is <hereby> granted free of charge to any person obtaining a copy of this",
        "this permission notice shall be included in all copies or <substantial> portions of the",
    ],
    "mpl-1.1": ["the <initial> developer of the original code is"],
    "mpl-2.0": [
        "if a copy of the <mpl> was not distributed with this file",
        "this source code form is <incompatible> with secondary {L}s",
    ],
    "ncsa": ["to <deal> with the software without restriction"],
    "ofl": ["neither the <font> software nor any of its individual components"],
    "openssl": [
        "developed by the <openssl> project for use in the openssl toolkit",
        "this product includes <cryptographic> software written by",
    ],
    "postgresql": [
        "for any purpose without fee and without a written agreement is <hereby> granted"
    ],
    "psf": ["this {L} agreement is between the <python> software foundation"],
    "blessing": ["in place of a legal notice here is a <blessing>"],
    "sspl-1.0": [
        "you must make the service source code available via network <download>"
    ],
    "unlicense": [
        "this is free and <unencumbered> software released into the public domain"
    ],
    "zlib": [
        "the origin of this software must not be <misrepresented>",
        "altered source versions must be <plainly> marked as such",
    ],
}

# Names and URLs that identify a specific licence version or variant.
VERSIONS = {
    "afl-2.1": ["<academic> free {L} {V}2 1", "<afl> 2 1"],
    "afl-3.0": ["<academic> free {L} {V}3 0", "<afl> 3 0"],
    "agpl-3.0": [
        "(?:gnu )?<affero> (?:general public {L}|gpl) {V}3(?: 0)?",
        "(?:gnu )?<affero> general public {L} as published by the free software foundation {V}3",
        "<agpl> {V}3(?: 0)?",
        "<agplv3>",
    ],
    "apache-1.1": [
        "<apache> (?:software )?{L} {V}1 1",
        "{L} (?:identifier )?<apache> 1 1",
    ],
    "apache-2.0": [
        "<apache> (?:software |public )?{L} {V}2(?: 0)?",
        "<apache> {V}2(?: 0)? {L}d?",
        "(?:{L}|identifier|under(?: the)?) <apache> {V}2(?: 0)?",
        "<apache> org licenses license 2 0",
    ],
    "apsl-2.0": ["<apple> public source {L} {V}2 0", "<apsl> 2 0"],
    "artistic-1.0": ["<artistic> (?:{L} )?{V}1 0"],
    "artistic-2.0": ["<artistic> (?:{L} )?{V}2 0"],
    "blueoak-1.0.0": ["blue <oak> model {L}", "<blueoak> 1 0 0"],
    "bsd-2-clause": [
        "<bsd> (?:2|two) clause",
        "(?:2|two) clause <bsd>",
        "simplified <bsd> {L}",
        "<freebsd> {L}",
    ],
    "bsd-3-clause": [
        "<bsd> (?:3|three) clause",
        "(?:3|three) clause <bsd>",
        "(?:new|modified|revised) <bsd> {L}",
    ],
    "bsd-4-clause": [
        "<bsd> (?:4|four) clause",
        "(?:4|four) clause <bsd>",
        "original <bsd> {L}",
    ],
    "0bsd": ["<0bsd>", "zero clause <bsd>", "<bsd> zero clause"],
    "bsl-1.0": [
        "<boost> software {L}(?: {V}1 0)?",
        "<bsl> 1 0",
        "<boost> org license 1 0",
    ],
    "busl-1.1": ["<business> source {L}(?: {V}1 1)?", "<busl> 1 1"],
    "cc-by-2.0": ["<cc> by 2 0", "<creativecommons> org licenses by 2 0"],
    "cc-by-3.0": [
        "<cc> by 3 0",
        "<creativecommons> org licenses by 3 0",
        "creative <commons> attribution (?:{L} )?{V}3 0",
    ],
    "cc-by-4.0": [
        "<cc> by 4 0",
        "<creativecommons> org licenses by 4 0",
        "creative <commons> attribution (?:{L} )?{V}4 0",
    ],
    "cc-by-nc": [
        "<cc> by nc",
        "<creativecommons> org licenses by nc",
        "<attribution> non ?commercial",
        "<namensnennung> (?:nicht ?kommerziell|keine kommerzielle nutzung)",
        "<attribution> pas d(?: |’)utilisation commerciale",
        "<atribución> no ?comercial",
    ],
    "cc-by-nc-nd": [
        "<cc> by nc nd",
        "<creativecommons> org licenses by nc nd",
        "<attribution> non ?commercial no ?deriv(?:s|atives|ative works)",
        "<namensnennung> nicht ?kommerziell keine ?bearbeitung(?:en)?",
        "<attribution> pas d(?: |’)utilisation commerciale pas de modification",
        "<atribución> no ?comercial sin ?derivadas",
    ],
    "cc-by-nc-sa": [
        "<cc> by nc sa",
        "<creativecommons> org licenses by nc sa",
        "<attribution> non ?commercial share ?alike",
        "<namensnennung> nicht ?kommerziell weitergabe unter gleichen bedingungen",
        "<attribution> pas d(?: |’)utilisation commerciale partage dans les mêmes conditions",
        "<atribución> no ?comercial compartir ?igual",
    ],
    "cc-by-nd": [
        "<cc> by nd",
        "<creativecommons> org licenses by nd",
        "<attribution> no ?deriv(?:s|atives|ative works)",
        "<namensnennung> keine ?bearbeitung(?:en)?",
        "<attribution> pas de modification",
        "<atribución> sin ?derivadas",
    ],
    "cc-by-sa": [
        "<cc> by sa",
        "<creativecommons> org licenses by sa",
        "<attribution> share ?alike",
        "<namensnennung> weitergabe unter gleichen bedingungen",
        "<attribution> partage dans les mêmes conditions",
        "<atribución> compartir ?igual",
    ],
    "cc0-1.0": [
        "<cc0>",
        "<creativecommons> org publicdomain zero",
        "creative <commons> zero",
    ],
    "cddl-1.0": ["common development and <distribution> {L} {V}1 0", "<cddl> {V}1 0"],
    "cddl-1.1": ["common development and <distribution> {L} {V}1 1", "<cddl> {V}1 1"],
    "cdla-permissive": [
        "community data {L} agreement <permissive>",
        "<cdla> permissive",
    ],
    "cdla-sharing": ["community data {L} <agreement> sharing", "<cdla> sharing"],
    "cecill-2.1": ["<cecill> {V}2 1"],
    "cecill-b": ["<cecill> b"],
    "cecill-c": ["<cecill> c"],
    "ecl-2.0": ["<educational> community {L} {V}2 0", "<ecl> 2 0"],
    "elastic-2.0": ["<elastic> {L} {V}2(?: 0)?", "<elv2>"],
    "epl-1.0": ["<eclipse> public {L} {V}1 0", "<epl> {V}1 ?0"],
    "epl-2.0": ["<eclipse> public {L} {V}2 0", "<epl> {V}2 ?0"],
    "eupl-1.1": ["<european> union public {L} {V}1 1", "<eupl> {V}1 1"],
    "eupl-1.2": ["<european> union public {L} {V}1 2", "<eupl> {V}1 2"],
    "gfdl-1.2": ["<gnu> free documentation {L} {V}1 2", "<gfdl> {V}1 2"],
    "gfdl-1.3": ["<gnu> free documentation {L} {V}1 3", "<gfdl> {V}1 3"],
    "gpl-1.0": ["<gnu> general public {L} {V}1(?: 0)?", "<gpl> {V}1 0", "<gplv1>"],
    "gpl-2.0": [
        "<gnu> (?:general )?public {L} {V}2(?: 0)?",
        "<gnu> general public {L} as published by the free software foundation {V}2",
        "<gpl> {V}2(?: 0)?",
        "<gplv2>",
    ],
    "gpl-3.0": [
        "<gnu> (?:general )?public {L} {V}3(?: 0)?",
        "<gnu> general public {L} as published by the free software foundation {V}3",
        "<gpl> {V}3(?: 0)?",
        "<gplv3>",
    ],
    "lgpl-2.0": [
        "<library> general public {L} {V}2(?: 0)?",
        "<lgpl> {V}2(?: 0)?",
        "<lgplv2>",
    ],
    "lgpl-2.1": [
        "<lesser> general public {L} {V}2 1",
        "<lesser> general public {L} as published by the free software foundation {V}2 1",
        "<lgpl> {V}2 1",
        "<lgplv2> 1",
        "<lesser> gpl {V}2 1",
    ],
    "lgpl-3.0": [
        "<lesser> (?:general public {L}|gpl) {V}3(?: 0)?",
        "<lesser> general public {L} as published by the free software foundation {V}3",
        "<lgpl> {V}3(?: 0)?",
        "<lgplv3>",
    ],
    "lppl-1.3": ["<latex> project public {L} {V}1 3[abc]?", "<lppl> {V}1 3[abc]?"],
    "mit-0": ["<mit> no attribution", "(?:{L}|identifier) <mit> 0"],
    "mpl-1.1": ["<mozilla> public {L} {V}1 1", "<mpl> {V}1 1"],
    "mpl-2.0": ["<mozilla> public {L} {V}2(?: 0)?", "<mpl> {V}2(?: 0)?", "<mplv2>"],
    "mulanpsl-2.0": ["<mulan> (?:psl|permissive software {L}) {V}2", "<mulanpsl> 2 0"],
    "ofl-1.1": ["open <font> {L} {V}1 1", "<ofl> {V}1 1"],
    "ogl-uk-3.0": ["open <government> {L} {V}3(?: 0)?", "<ogl> (?:uk )?{V}3(?: 0)?"],
    "osl-3.0": ["open <software> {L} {V}3 0", "<osl> {V}3 0"],
    "upl-1.0": ["universal <permissive> {L}(?: {V}1 0)?", "<upl> 1 0"],
    "zpl-2.1": ["<zope> public {L} {V}2 1", "<zpl> {V}2 1"],
}

# Unversioned licence names, and usage restrictions stated in place of a licence.
NAMES = {
    "afl": ["<academic> free {L}"],
    "agpl": ["(?:gnu )?<affero> (?:general public {L}|gpl)", "<agpl>"],
    "all-rights-reserved": [
        "all rights <reserved>",
        "alle rechte <vorbehalten>",
        "tous <droits> r(?:é|É|e)serv(?:é|É|e)s",
        "todos los <derechos> reservados",
        "tutti i <diritti> (?:sono )?riservati",
        "todos os <direitos> reservados",
        "alle rechten <voorbehouden>",
    ],
    "apache": ["<apache> (?:software {L}|licence)"],
    "apsl": ["<apple> public source {L}"],
    "artistic": [
        "(?:perl|under the) <artistic> {L}",
        "under the same terms as <perl> itself",
    ],
    "beerware": ["<beerware>", "<beer> ware {L}"],
    "bsd": ["<bsd> (?:style |like )?{L}d?"],
    "cc-by": ["creative <commons> attribution", "<creativecommons> org licenses by"],
    "cddl": ["common development and <distribution> {L}", "<cddl>"],
    "cecill": ["<cecill> (?:free software )?{L}", "{L} <cecill>"],
    "commons-clause": ["<commons> clause"],
    "cpal": ["common public <attribution> {L}"],
    "cpl": ["<common> public {L}"],
    "epl": ["<eclipse> public {L}"],
    "etalab": ["licence <ouverte>", "<etalab> 2 0"],
    "eula": ["end user {L} <agreement>", "<eula>"],
    "eupl": ["<european> union public {L}", "<eupl>"],
    "ftl": ["<freetype> (?:project )?{L}"],
    "gfdl": ["<gnu> (?:free documentation {L}|fdl)", "<gfdl>"],
    "gpl": [
        "<gnu> (?:gpl|public {L}|general public licence)",
        "under (?:the )?<gpl>",
        "<gpl> {L}d?",
    ],
    "hippocratic": ["<hippocratic> {L}"],
    "ipl": ["<ibm> public {L}"],
    "isc": ["<isc> {L}", "(?:{L}|identifier) <isc>"],
    "lal": ["free <art> {L}", "licence art <libre>"],
    "lgpl": [
        "<lesser> (?:general public {L}|gpl)",
        "<library> general public {L}",
        "<lgpl>",
    ],
    "lppl": ["<latex> project public {L}"],
    "mit": [
        "<mit> (?:licence|licensed|style {L})",
        "(?:license|identifier|licensed under(?: the)?) <mit>",
        "<opensource> org licenses? mit",
        "<expat> {L}",
    ],
    "mpl": ["<mozilla> public {L}", "<mozilla> org mpl"],
    "ms-pl": ["<microsoft> public {L}", "(?:{L}|identifier) ms <pl>"],
    "ms-rl": ["<microsoft> reciprocal {L}", "(?:{L}|identifier) ms <rl>"],
    "ncsa": ["<ncsa> open source {L}"],
    "no-redistribution": [
        "may not be (?:published broadcast rewritten or |copied or )?<redistributed>",
        "no part of this (?:publication|book|work|document) may be <reproduced>",
        "unauthori[sz]ed (?:copying|reproduction|distribution)(?: [^ ]+){0,8} is "
        "(?:strictly )?<prohibited>",
    ],
    "no-training": [
        "may not be used (?:to train|for training) (?:any )?<machine> learning",
        "text and data <mining>(?: [^ ]+){0,8} (?:is prohibited|is not permitted|are reserved)",
    ],
    "non-commercial": [
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) <only>",
        "not for <commercial> use",
        "for (?:research|educational|academic) (?:use|purposes) <only>",
    ],
    "odbl": ["open <database> {L}", "<odbl>"],
    "odc-by": ["open data <commons> attribution {L}", "<odc> by"],
    "ofl": ["(?:sil )?open <font> {L}"],
    "ogl": ["open <government> {L}"],
    "openrail": ["<openrail>", "open <rail> m {L}"],
    "openssl": ["<openssl> {L}"],
    "osl": ["open <software> {L}"],
    "pddl": ["public domain <dedication> and {L}", "<pddl> 1 0"],
    "php": ["<php> {L}"],
    "polyform": ["<polyform> (?:noncommercial|shield|strict|perimeter|small business)"],
    "postgresql": ["<postgresql> {L}"],
    "proprietary": [
        "<proprietary> and confidential",
        "confidential and <proprietary>",
        "under a <proprietary> {L}",
    ],
    "psf": ["<python> software foundation {L}", "<psf> (?:{L}|2 0)"],
    "public-domain": [
        "(?:released|placed|dedicated|is|are) (?:hereby )?(?:in|into|to) the public <domain>",
        "public <domain> (?:mark|dedication)",
        "<creativecommons> org publicdomain mark",
        "<gemeinfrei>",
        "dans le <domaine> public",
        "de <dominio> público",
    ],
    "qpl": ["<q> public {L}"],
    "ruby": ["<ruby> {L}", "under the same terms as <ruby>"],
    "sleepycat": ["<sleepycat> {L}"],
    "sspl": ["<server> side public {L}", "<sspl>"],
    "unicode": ["<unicode> (?:inc )?{L}"],
    "unlicense": ["(?:the|{L}|identifier) <unlicense>", "<unlicense> org"],
    "vim": ["<vim> {L}"],
    "w3c": ["<w3c> (?:software|document)(?: and document)?(?: notice and)? {L}"],
    "wtfpl": ["<wtfpl>"],
    "x11": ["<x11> {L}"],
    "zlib": ["<zlib> (?:libpng )?{L}", "(?:{L}|identifier) <zlib>"],
}

# Generic indicators of licensing terms that do not identify a specific licence.
HINTS = {
    "copyright": [
        "<copyright> (?:c |© ?)?(?:19|20)[0-9][0-9]",
        "<©> (?:19|20)[0-9][0-9]",
    ],
    "creative-commons": ["creative <commons>", "<creativecommons> org"],
    "no-warranty": [
        "provided as is without (?:any )?<warranty>",
        "without any <warranty> without",
    ],
    "unknown": [
        "<spdx> license identifier [^ ]+",
        "<licensed> under (?:the terms of )?(?:the |an? )?(?:gnu )?[^ ]+",
        "see the (?:{L}|copying) <file> (?:for|in|at)",
        "<dual> {L}d",
    ],
}
