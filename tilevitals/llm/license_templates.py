"""Notice templates used for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The reference text of a license notice.

    Templates in the same `family` differ by only a few words, so a passage is labelled with the best match only.

    Notices of different licenses share most of their words, so a passage must also contain each of the `names`, such
    as the license name and version, as an exact phrase.
    """

    label: str
    family: str
    text: str
    names: tuple[str, ...] = ()


# License names mapped to the label that an exact phrase match assigns.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The standard notices prescribed by each license, plus common one-line statements.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)
_GNU_LINE = "licensed under the GNU {name} License, version {version}"
_GNU_LICENSES = {
    "gpl-2.0": ("General Public", "2"),
    "gpl-3.0": ("General Public", "3"),
    "lgpl-2.1": ("Lesser General Public", "2.1"),
    "lgpl-3.0": ("Lesser General Public", "3"),
    "agpl-3.0": ("Affero General Public", "3"),
}
_CC_NOTICE = "licensed under a Creative Commons {name} 4.0 International License"
_CC_LINE = "licensed under CC {code} 4.0"
_CC_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at"
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_MPL = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at"
)
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_CC0 = "To the extent possible under law, has waived all copyright and related or neighboring rights to this work."

TEMPLATES = (
    *(
        LicenseTemplate(
            label,
            "gnu",
            wording.format(name=name, version=version),
            (f"GNU {name}", version),
        )
        for label, (name, version) in _GNU_LICENSES.items()
        for wording in (_GNU_NOTICE, _GNU_LINE)
    ),
    *(
        LicenseTemplate(
            f"cc-{code}-4.0",
            "commons",
            wording.format(name=name, code=code),
            (f"{title} 4.0",),
        )
        for code, name in _CC_LICENSES.items()
        for wording, title in ((_CC_NOTICE, name), (_CC_LINE, f"CC {code}"))
    ),
    LicenseTemplate("apache-2.0", "apache", _APACHE, ("Apache License", "2.0")),
    LicenseTemplate(
        "apache-2.0",
        "apache",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    LicenseTemplate("mit", "mit", _MIT),
    LicenseTemplate("mit", "mit", "under the MIT License", ("MIT License",)),
    LicenseTemplate("bsd-2-clause", "bsd", _BSD),
    LicenseTemplate("bsd-3-clause", "bsd", _BSD + _BSD_THIRD_CLAUSE),
    LicenseTemplate("isc", "isc", _ISC),
    LicenseTemplate("mpl-2.0", "mpl", _MPL, ("Mozilla", "2.0")),
    LicenseTemplate(
        "unlicense", "unlicense", _UNLICENSE, ("unencumbered", "public domain")
    ),
    LicenseTemplate("cc0-1.0", "cc0", _CC0, ("waived",)),
    LicenseTemplate(
        "all-rights-reserved", "reserved", "All rights reserved", ("all rights",)
    ),
)
