"""Licence detection rules for identifiers, URLs, names, notices and excerpts of licence text.

A pattern is a regular expression over whole words, written in lower case with single spaces and no
punctuation: `GPL-2.0` becomes `gpl 2 0`. `<name>` expands to an entry of `PATTERN_MACROS`. A rule
is only evaluated on texts that contain one of its keywords, so every match must contain one.
"""

import re
from dataclasses import dataclass
from enum import IntEnum


class Evidence(IntEnum):
    """A match's evidence type. The value is both its overlap priority and confidence in percent."""

    MENTION = 40
    NAME = 70
    ADDRESS = 80
    NOTICE = 85
    WORDING = 90
    TAG = 95
    DENIAL = 100


PATTERN_MACROS = {
    "lic": "licen[sc]e",
    "given": "(?:licen[sc]ed|released|distributed|published|available|provided|covered)",
    "under": "under (?:the terms (?:and conditions )?of )?(?:the |an? )?",
    "v": "(?:version |ver |v |v)?",
    "-v": "(?: version | ver | v | v| |v)?",
    "0": "(?: 0)?",
    "later": "or (?:at your option )?(?:any )?later",
    "fsf": "as published by the free software foundation (?:either )?",
    "spdx": "spdx license identifier",
    "osi": "opensource org licenses?",
    "ccurl": "creativecommons org licenses",
    "ccby": "creative commons attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
    "any": r"[^\x20#]+",
}


@dataclass(frozen=True)
class Rule:
    """A detection rule. Unlabelled rules only suppress others; pinned ones are never suppressed."""

    label: str | None
    keywords: str
    pattern: str
    evidence: Evidence
    pinned: bool = False

    @property
    def regex(self) -> str:
        """The pattern with its macros expanded."""
        return re.sub(
            r"<([\w-]+)>", lambda match: PATTERN_MACROS[match[1]], self.pattern
        )


# Phrases that are always reported, regardless of context.
BASE_RULES = (
    Rule("mit", "mit", "under the mit license", Evidence.NOTICE, pinned=True),
    Rule("apache-2", "apache", "apache license version 2", Evidence.NAME, pinned=True),
    Rule("cc-by-nc", "cc", "cc by nc", Evidence.NAME, pinned=True),
)

# Each entry is a (label, keywords, pattern) tuple.
_SIGNATURES = {
    Evidence.DENIAL: [
        (None, "under", "(?:not|never|no longer) (?:be |been )?<given> <under><any>"),
        (None, "under", "(?:formerly|previously) <given> <under><any>"),
        (None, "compatible incompatible", "(?:in)?compatible with (?:the )?<any>"),
        (None, "compatible incompatible", "[al]?gpl (?:in)?compatible"),
        (None, "domain", "not (?:yet )?(?:in|part of) the public domain"),
    ],
    Evidence.TAG: [
        ("mit-0", "spdx", "<spdx> mit 0"),
        ("mit", "spdx", "<spdx> mit"),
        ("apache-2", "spdx", "<spdx> apache 2 0"),
        ("gpl-2-or-later", "spdx", "<spdx> gpl 2 0 or later"),
        ("gpl-3-or-later", "spdx", "<spdx> gpl 3 0 or later"),
        ("gpl-2", "spdx", "<spdx> gpl 2 0(?: only)?"),
        ("gpl-3", "spdx", "<spdx> gpl 3 0(?: only)?"),
        ("lgpl-2.1", "spdx", "<spdx> lgpl 2 1"),
        ("lgpl-3", "spdx", "<spdx> lgpl 3 0"),
        ("agpl-3", "spdx", "<spdx> agpl 3 0"),
        ("bsd-2-clause", "spdx", "<spdx> bsd 2 clause"),
        ("bsd-3-clause", "spdx", "<spdx> bsd 3 clause"),
        ("0bsd", "spdx", "<spdx> 0bsd"),
        ("isc", "spdx", "<spdx> isc"),
        ("mpl-2", "spdx", "<spdx> mpl 2 0"),
        ("epl-2", "spdx", "<spdx> epl 2 0"),
        ("boost-1", "spdx", "<spdx> bsl 1 0"),
        ("busl-1.1", "spdx", "<spdx> busl 1 1"),
        ("zlib", "spdx", "<spdx> zlib"),
        ("unlicense", "spdx", "<spdx> unlicense"),
        ("cc0", "spdx", "<spdx> cc0 1 0"),
    ],
    Evidence.WORDING: [
        (
            "mit",
            "hereby",
            "permission is hereby granted free of charge to any person obtaining",
        ),
        (
            "mit",
            "substantial",
            "notice shall be included in all copies or substantial portions",
        ),
        (
            "boost-1",
            "hereby",
            "hereby granted free of charge to any person or organization",
        ),
        ("isc", "fee", "distribute this software for any purpose with or without fee"),
        ("bsd", "redistribution", "redistribution and use in source and binary forms"),
        (
            "bsd-3-clause",
            "endorse",
            "be used to endorse or promote products derived from this",
        ),
        (
            "bsd-4-clause",
            "advertising",
            "all advertising materials mentioning features or use",
        ),
        (
            "apache-2",
            "asf",
            "licensed to the apache software foundation asf under one or more",
        ),
        (
            "apache-2",
            "reproduction",
            "terms and conditions for use reproduction and distribution",
        ),
        ("gpl-2", "1991", "gnu general public license version 2 june 1991"),
        ("gpl-3", "2007", "gnu general public license version 3 29 june 2007"),
        (
            "gpl-3",
            "copyleft",
            "gnu general public license is a free copyleft license for software",
        ),
        (
            "lgpl-2.1",
            "1999",
            "gnu lesser general public license version 2 1 february 1999",
        ),
        (
            "agpl-3",
            "cooperation",
            "cooperation with the community in the case of network server",
        ),
        (
            "gfdl",
            "invariant",
            "with no invariant sections (?:with )?no front cover texts",
        ),
        ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
        (
            "zlib",
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
        (
            "unlicense",
            "unencumbered",
            "unencumbered software released into the public domain",
        ),
        (
            "cc0",
            "waived",
            "has waived all copyright and related or neighbou?ring rights",
        ),
        (
            "postgresql",
            "agreement",
            "for any purpose without fee and without a written agreement",
        ),
        ("beerware", "beer", "this stuff is worth it you can buy me a beer"),
        ("json", "evil", "the software shall be used for good not evil"),
        (
            "artistic",
            "semblance",
            "some semblance of artistic control over the development",
        ),
        (
            "ofl-1.1",
            "font",
            "neither the font software nor any of its individual components",
        ),
        (
            "psf-2",
            "psf",
            "this license agreement is between the python software foundation psf",
        ),
        (
            "sqlite-blessing",
            "blessing",
            "in place of a legal notice here is a blessing",
        ),
        (
            "fsf-permissive",
            "royalty",
            "are permitted in any medium without royalty provided",
        ),
        (
            "proprietary",
            "prohibited",
            "copying of this file via any medium is strictly prohibited",
        ),
        (
            "all-rights-reserved",
            "reproduced",
            "no part of this <any> may be reproduced",
        ),
        (
            "all-rights-reserved",
            "rewritten",
            "may not be published broadcast rewritten or",
        ),
    ],
    Evidence.NOTICE: [
        ("mit", "mit expat", "<given> <under>(?:mit|expat)(?: <lic>)?"),
        ("mit", "mit", "<lic> mit|mit licen[sc]ed"),
        ("mit", "mit", "governed by an? mit style <lic>"),
        ("mit", "lizenz", "unter der mit lizenz"),
        ("mit", "licencia", "bajo (?:la )?licencia mit"),
        (
            "apache-2",
            "apache",
            "<given> <under>apache (?:software )?(?:<lic> )?<v>2<0>",
        ),
        (
            "apache-2",
            "apache",
            "(?:<lic>|licencia) apache <v>2<0>|apache lizenz <v>2<0>",
        ),
        ("bsd", "bsd", "governed by a bsd style <lic>"),
        ("isc", "isc", "<given> <under>isc(?: <lic>)?"),
        ("unlicense", "unlicense", "<given> <under>unlicense"),
        (
            "gpl-2-or-later",
            "gnu",
            "gnu general public <lic> <fsf><v>2 (?:of the <lic> )?<later>",
        ),
        (
            "gpl-3-or-later",
            "gnu",
            "gnu general public <lic> <fsf><v>3 (?:of the <lic> )?<later>",
        ),
        ("gpl-2", "gnu", "gnu general public <lic> <fsf><v>2"),
        ("gpl-3", "gnu", "gnu general public <lic> <fsf><v>3"),
        ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public <lic> <fsf><v>2 1"),
        ("lgpl-3", "lesser", "(?:gnu )?lesser general public <lic> <fsf><v>3"),
        ("agpl-3", "affero", "(?:gnu )?affero general public <lic> <fsf><v>3"),
        (
            "public-domain",
            "domain",
            "(?:dedicated to|released into|placed in) the public domain",
        ),
        ("public-domain", "domain", "this <any> is in the public domain"),
        ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
        ("public-domain", "domaine", "est dans le domaine public"),
        ("public-domain", "dominio", "(?:es de|en el) dominio público"),
        (
            "us-government-work",
            "government",
            "a work of the (?:u s|united states) government",
        ),
        ("all-rights-reserved", "reserved", "all rights reserved"),
        ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
        ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
        ("all-rights-reserved", "derechos", "todos los derechos reservados"),
        ("all-rights-reserved", "direitos", "todos os direitos reservados"),
        ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
        ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
        (
            "proprietary",
            "proprietary",
            "proprietary and confidential|confidential and proprietary",
        ),
        (
            "non-commercial",
            "commercial noncommercial",
            "for <nc> (?:use|purposes) only",
        ),
        (
            "research-only",
            "research",
            "for (?:academic )?research (?:use|purposes) only",
        ),
        ("personal-use", "personal", "for (?:your )?personal use only"),
        (
            "no-text-mining",
            "mining",
            "text and data mining (?:is|are) (?:prohibited|reserved)",
        ),
        (
            "no-model-training",
            "train training",
            "not be used (?:to train|for training) ai",
        ),
    ],
    Evidence.ADDRESS: [
        ("mit", "mit", "<osi> mit|mit license org"),
        ("apache-2", "apache", "apache org licenses license 2 0|<osi> apache 2 0"),
        ("bsd-2-clause", "opensource", "<osi> bsd 2 clause"),
        ("bsd-3-clause", "opensource", "<osi> bsd 3 clause"),
        ("isc", "opensource", "<osi> isc"),
        ("gpl-2", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
        ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
        ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
        ("lgpl-3", "gnu", "gnu org licenses lgpl 3 0"),
        ("agpl-3", "gnu", "gnu org licenses agpl(?: 3 0)?"),
        ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
        ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
        ("epl-1", "eclipse", "eclipse org legal epl v10"),
        ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
        ("boost-1", "boost", "boost org license 1 0"),
        ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
        ("unlicense", "unlicense", "unlicense org"),
        ("wtfpl", "wtfpl", "wtfpl net"),
        ("cc-by", "creativecommons", "<ccurl> by"),
        ("cc-by-sa", "creativecommons", "<ccurl> by sa"),
        ("cc-by-nd", "creativecommons", "<ccurl> by nd"),
        ("cc-by-nc", "creativecommons", "<ccurl> by nc"),
        ("cc-by-nc-sa", "creativecommons", "<ccurl> by nc sa"),
        ("cc-by-nc-nd", "creativecommons", "<ccurl> by (?:nc nd|nd nc)"),
        ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
        ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
        ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
        ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
        ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
        ("lppl", "lppl", "latex project org lppl"),
        ("unicode", "unicode", "unicode org (?:copyright html|license txt)"),
    ],
    Evidence.NAME: [
        ("mit", "mit expat", "(?:mit|expat) (?:software |open source )?<lic>"),
        ("mit-0", "mit", "mit no attribution|mit 0 <lic>"),
        ("x11", "x11", "(?:mit )?x11 <lic>"),
        ("apache-1.1", "apache", "apache (?:software )?<lic> <v>1 1"),
        (
            "apache-2",
            "apache",
            "apache (?:software )?<lic> <v>2<0>|apache <v>2<0> <lic>",
        ),
        ("apache", "apache", "apache (?:software )?<lic>"),
        ("0bsd", "bsd", "(?:bsd zero clause|zero clause bsd)(?: <lic>)?"),
        (
            "bsd-2-clause",
            "bsd",
            "bsd 2 clause|(?:(?:2|two) clause|simplified) bsd(?: <lic>)?",
        ),
        ("bsd-3-clause", "bsd", "bsd 3 clause|(?:3|three) clause bsd(?: <lic>)?"),
        ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd <lic>"),
        (
            "bsd-4-clause",
            "bsd",
            "bsd 4 clause|(?:(?:4|four) clause|original) bsd <lic>",
        ),
        ("bsd", "bsd", "bsd (?:style |like )?<lic>"),
        ("isc", "isc", "isc <lic>"),
        ("gpl-1", "general", "(?:gnu )?general public <lic> (?:gpl )?<v>1<0>"),
        ("gpl-2", "general", "(?:gnu )?general public <lic> (?:gpl )?<v>2<0>"),
        ("gpl-3", "general", "(?:gnu )?general public <lic> (?:gpl )?<v>3<0>"),
        ("gpl-2-or-later", "general", "(?:gnu )?general public <lic> <v>2<0> <later>"),
        ("gpl-3-or-later", "general", "(?:gnu )?general public <lic> <v>3<0> <later>"),
        ("gpl-2", "gnu", "version 2 of the gnu general public <lic>"),
        ("gpl-3", "gnu", "version 3 of the gnu general public <lic>"),
        ("gpl-2", "gpl gpl2 gplv2", "(?:gnu )?gpl<-v>2<0>"),
        ("gpl-3", "gpl gpl3 gplv3", "(?:gnu )?gpl<-v>3<0>"),
        ("gpl-2-or-later", "gpl gpl2 gplv2", "(?:gnu )?gpl<-v>2<0> <later>"),
        ("gpl-3-or-later", "gpl gpl3 gplv3", "(?:gnu )?gpl<-v>3<0> <later>"),
        ("gpl", "general gpl", "(?:gnu )?general public <lic>|gnu gpl"),
        ("gpl", "publique", "licence publique générale gnu"),
        ("gpl", "licencia", "licencia pública general (?:de )?gnu"),
        (
            "lgpl-2",
            "library",
            "(?:gnu )?library general public <lic>(?: (?:<fsf>)?<v>2)?",
        ),
        (
            "lgpl-2.1",
            "lesser",
            "(?:gnu )?lesser general public <lic> <v>2 1(?: <later>)?",
        ),
        (
            "lgpl-3",
            "lesser",
            "(?:gnu )?lesser general public <lic> <v>3<0>(?: <later>)?",
        ),
        ("lgpl-2.1", "lgpl lgpl2 lgplv2", "lgpl<-v>2 1"),
        ("lgpl-3", "lgpl lgpl3 lgplv3", "lgpl<-v>3<0>"),
        ("lgpl", "lesser", "(?:gnu )?lesser general public <lic>"),
        (
            "agpl-3",
            "affero",
            "(?:gnu )?affero general public <lic> (?:agpl )?<v>3<0>(?: <later>)?",
        ),
        ("agpl-3", "agpl agpl3 agplv3", "agpl<-v>3<0>"),
        ("agpl", "affero", "(?:gnu )?affero (?:general public <lic>|gpl)"),
        ("gfdl", "gnu", "gnu (?:free documentation <lic>|fdl)"),
        ("classpath-exception", "classpath", "classpath exception"),
        ("gcc-exception", "gcc", "gcc runtime library exception"),
        ("llvm-exception", "llvm", "with llvm exceptions?"),
        ("mpl-1.1", "mozilla mpl", "(?:mozilla public <lic>|mpl) <v>1 1"),
        ("mpl-2", "mozilla mpl", "(?:mozilla public <lic>|mpl) <v>2<0>"),
        ("mpl", "mozilla", "mozilla public <lic>"),
        ("epl-1", "eclipse epl", "(?:eclipse public <lic>|epl) <v>1 0"),
        ("epl-2", "eclipse epl", "(?:eclipse public <lic>|epl) <v>2 0"),
        ("epl", "eclipse", "eclipse public <lic>"),
        ("edl-1", "eclipse", "eclipse distribution <lic>"),
        (
            "cddl",
            "development cddl",
            "common development and distribution <lic>|cddl <v>1 [01]",
        ),
        ("cpl-1", "common", "common public <lic>"),
        ("cpal-1", "attribution", "common public attribution <lic>"),
        ("eupl", "european eupl", "european union public <lic>|eupl <v>1 [012]"),
        ("cecill", "cecill", "cecill (?:[bc]|<v>[12]|<lic>)|licence cecill"),
        ("artistic-1", "artistic", "artistic <lic> <v>1 0|perl artistic <lic>"),
        ("artistic-2", "artistic", "artistic <lic> <v>2<0>"),
        ("perl", "perl", "under the same terms as perl(?: 5)? itself"),
        ("afl", "academic", "academic free <lic>"),
        ("osl", "software", "open software <lic>"),
        ("ecl-2", "educational", "educational community <lic>"),
        ("boost-1", "boost", "boost software <lic>"),
        ("zlib", "zlib", "zlib (?:libpng )?<lic>"),
        ("libpng", "libpng", "libpng <lic>"),
        ("psf-2", "python psf", "(?:python software foundation|psf) <lic>"),
        ("php", "php", "php <lic> <v>3"),
        ("ruby", "ruby", "ruby (?:s )?<lic>"),
        ("postgresql", "postgresql", "postgresql <lic>"),
        ("openssl", "openssl ssleay", "(?:openssl|ssleay) <lic>"),
        ("openldap", "openldap", "openldap public <lic>"),
        ("ncsa", "ncsa", "ncsa open source <lic>"),
        ("ms-pl", "microsoft", "microsoft (?:public|permissive) <lic>"),
        ("ms-rl", "reciprocal", "microsoft reciprocal <lic>"),
        ("apsl", "apple", "apple public source <lic>"),
        ("ipl-1", "ibm", "ibm public <lic>"),
        ("npl", "netscape", "netscape public <lic>"),
        ("zpl", "zope", "zope public <lic>"),
        ("erlang", "erlang", "erlang public <lic>"),
        ("lppl", "latex", "latex project public <lic>"),
        ("upl-1", "permissive", "universal permissive <lic>"),
        ("blue-oak-1", "oak", "blue oak model <lic>"),
        ("mulan-psl", "mulan", "mulan (?:permissive software <lic>|psl)"),
        ("nasa-1.3", "nasa", "nasa open source agreement"),
        ("sleepycat", "sleepycat", "sleepycat (?:public )?<lic>"),
        ("freetype", "freetype", "freetype (?:project )?<lic>"),
        ("vim", "vim", "vim <lic>"),
        ("w3c", "w3c", "w3c (?:software|document) (?:notice and |and document )?<lic>"),
        ("unicode", "unicode", "unicode (?:inc )?<lic>"),
        ("ofl-1.1", "font", "(?:sil )?open font <lic>"),
        ("ubuntu-font", "ubuntu", "ubuntu font <lic>"),
        ("wtfpl", "wtfpl", "wtfpl"),
        ("beerware", "beer beerware", "beer ?ware <lic>"),
        ("unlicense", "unlicense", "the unlicense"),
        ("sspl-1", "server", "server side public <lic>"),
        ("busl-1.1", "business", "business source <lic>"),
        ("elastic-2", "elastic", "elastic <lic> <v>2<0>"),
        ("fsl", "functional", "functional source <lic>"),
        ("commons-clause", "clause", "commons clause <lic> condition"),
        ("polyform-noncommercial", "polyform", "polyform <nc>"),
        ("hippocratic", "hippocratic", "hippocratic <lic>"),
        ("openrail", "openrail rail", "(?:creativeml|bigscience|bigcode) open ?rail"),
        ("llama-community", "llama", "llama (?:[0-9] ){0,2}community <lic>"),
        ("eula", "agreement", "end user <lic> agreement"),
        (
            "cc-by",
            "cc",
            "cc by (?:[1-4] [05]|<lic>)|under (?:a )?cc by(?! (?:sa|nc|nd))",
        ),
        ("cc-by-sa", "cc", "cc by sa"),
        ("cc-by-nd", "cc", "cc by nd"),
        ("cc-by-nc-sa", "cc", "cc by nc sa"),
        ("cc-by-nc-nd", "cc", "cc by nc nd"),
        ("cc-by", "commons", "<ccby>"),
        ("cc-by-sa", "commons", "<ccby> <sa>"),
        ("cc-by-nd", "commons", "<ccby> <nd>"),
        ("cc-by-nc", "commons", "<ccby> <nc>"),
        ("cc-by-nc-sa", "commons", "<ccby> <nc> <sa>"),
        ("cc-by-nc-nd", "commons", "<ccby> <nc> <nd>"),
        (
            "cc-by",
            "commons",
            "creative commons (?:namensnennung|atribución|reconocimiento)",
        ),
        (
            "cc-by-sa",
            "commons",
            "creative commons namensnennung weitergabe unter gleichen",
        ),
        ("cc-by-nc", "commons", "creative commons namensnennung nicht ?kommerziell"),
        ("cc-by-sa", "commons", "<ccby> partage dans les mêmes conditions"),
        ("cc-by-nc", "commons", "<ccby> pas d(?: |’)utilisation commerciale"),
        (
            "cc-by-sa",
            "commons",
            "creative commons (?:atribución|reconocimiento) compartir ?igual",
        ),
        (
            "cc-by-nc",
            "commons",
            "creative commons (?:atribución|reconocimiento) no ?comercial",
        ),
        ("cc0", "cc0 zero", "cc0(?: 1 0)?|(?:cc|creative commons) zero"),
        ("odbl", "database odbl", "open database <lic>|odbl"),
        ("odc-by", "commons odc", "open data commons attribution <lic>|odc by"),
        ("pddl", "dedication", "public domain dedication and <lic>"),
        (
            "cdla-permissive",
            "permissive",
            "(?:community data <lic> agreement|cdla) permissive",
        ),
        ("cdla-sharing", "sharing", "(?:community data <lic> agreement|cdla) sharing"),
        ("ogl", "government", "open government <lic>"),
        ("etalab", "ouverte", "licence ouverte"),
        ("dl-de", "datenlizenz", "datenlizenz deutschland"),
        ("free-art", "art", "free art <lic>|licence art libre"),
        ("gutenberg", "gutenberg", "project gutenberg (?:tm )?<lic>"),
    ],
    Evidence.MENTION: [
        ("gpl", "gpl", "gpl"),
        ("lgpl", "lgpl", "lgpl"),
        ("agpl", "agpl", "agpl"),
        ("gfdl", "gfdl", "gfdl"),
        ("eula", "eula", "eula"),
        ("creative-commons", "commons", "creative commons"),
        ("creative-commons", "reserved", "some rights reserved"),
        ("public-domain", "domain", "public domain"),
        ("crown-copyright", "crown", "crown copyright"),
        ("copyright", "copyright ©", "(?:copyright (?:c |© )?|© )(?:19|20)[0-9]{2}"),
    ],
}

# When two matches have the same span and priority, the earlier rule takes precedence.
RULES = (
    *BASE_RULES,
    *(
        Rule(*entry, evidence)
        for evidence, entries in _SIGNATURES.items()
        for entry in entries
    ),
)
