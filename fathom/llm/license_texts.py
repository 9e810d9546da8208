"""Public license notices by SPDX identifier, as authors put them into files."""

from __future__ import annotations

BSD_SOURCE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer.")
BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement:")
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
BSD_WARRANTY = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 (header)": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied."),
    "MIT": "Released under the MIT License.",
    "MIT (full)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 (header)": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "all rights reserved": "All rights reserved.",
    "MIT-0 (full)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so. "
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND"),
    "ISC (full)": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "0BSD (full)": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    "BSD-2-Clause (full)": f"{BSD_SOURCE} {BSD_BINARY} {BSD_WARRANTY}",
    "BSD-3-Clause (full)": f"{BSD_SOURCE} {BSD_BINARY} {BSD_NAMES} {BSD_WARRANTY}",
    "BSD-4-Clause (full)": f"{BSD_SOURCE} {BSD_BINARY} {BSD_ADVERTISING} {BSD_NAMES} {BSD_WARRANTY}",
    "Zlib (full)": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software. Permission is granted to anyone to use "
        "this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    "Unlicense (full)": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means."),
    "BSL-1.0 (header)": (
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "http://www.boost.org/LICENSE_1_0.txt)"),
    "MPL-1.1 (header)": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may "
        "not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.mozilla.org/MPL/"),
    "MPL-2.0 (header)": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "EPL-1.0 (header)": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution, and is available at"),
    "EPL-2.0 (header)": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at"),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work."),
}
GNU = [("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
       ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
SCOPES = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
# What authors call a license in a sentence of their own.
NAMES = {
    "MIT License": "MIT", "ISC License": "ISC", "BSD 2-Clause License": "BSD-2-Clause",
    "BSD 3-Clause License": "BSD-3-Clause", "Apache License 2.0": "Apache-2.0", "GPL 2": "GPL-2.0", "GPL 3": "GPL-3.0",
    "GPLv2": "GPL-2.0", "GPLv3": "GPL-3.0", "LGPL 2.1": "LGPL-2.1", "LGPL 3": "LGPL-3.0", "AGPL 3": "AGPL-3.0",
    "Mozilla Public License 2.0": "MPL-2.0", "Eclipse Public License 2.0": "EPL-2.0",
    "Boost Software License 1.0": "BSL-1.0", "zlib License": "Zlib", "Unlicense": "Unlicense"}


def all_notices() -> dict[str, str]:
    """The notices above and those of license families, which differ in a name and a version."""
    family = {}
    for spdx, name, version in GNU:
        family |= {
            spdx: f"This work is licensed under the GNU {name} Public License, version {version}.",
            f"{spdx} (header)": NOTICES["GPL-3.0 (header)"].replace("GNU General", f"GNU {name}").replace(
                "version 3", f"version {version}"),
            f"{spdx} (only)": (
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                f"{name} Public License version {version} as published by the Free Software Foundation."),
            f"{spdx} (named)": f"under the GNU {name} Public License {version}",
        }
    # version 2 was not called Lesser yet, but many files say so
    family["LGPL-2.0 (Lesser)"] = family["LGPL-2.0 (header)"].replace("Library", "Lesser")
    for code, name in CREATIVE_COMMONS.items():
        for version, scope in SCOPES.items():
            family |= {
                f"CC-{code}-{version} (short)": f"Licensed under CC {code} {version}.",
                f"CC-{code}-{version} (long)":
                    f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
            }
    family |= {f"{spdx} ({name})": f"under the {name}" for name, spdx in NAMES.items()}
    known = set(NOTICES.values())
    found = NOTICES | {name: text for name, text in family.items() if text not in known}
    ids = {name.split(" (")[0] for name in found} - {"all rights reserved"}
    ids |= {f"{spdx}-{which}" for spdx, _, _ in GNU for which in ("only", "or-later")}
    return found | {f"{spdx} (tag)": f"SPDX-License-Identifier: {spdx}" for spdx in sorted(ids)}


TEMPLATES = all_notices()
