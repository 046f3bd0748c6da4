"""International calling codes and E.164 phone numbers."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# ITU-T E.164 country calling codes by country name, alphabetical, digits only.
# Every North American Numbering Plan member is '1'.  'UK' and 'USA' are the
# short names the order system uses.
CALLING_CODES_TEXT = """
Afghanistan: 93
Albania: 355
Algeria: 213
Andorra: 376
Angola: 244
Antigua and Barbuda: 1
Argentina: 54
Armenia: 374
Australia: 61
Austria: 43
Azerbaijan: 994
Bahamas: 1
Bahrain: 973
Bangladesh: 880
Barbados: 1
Belarus: 375
Belgium: 32
Belize: 501
Benin: 229
Bhutan: 975
Bolivia: 591
Bosnia and Herzegovina: 387
Botswana: 267
Brazil: 55
Brunei: 673
Bulgaria: 359
Burkina Faso: 226
Burundi: 257
Cabo Verde: 238
Cambodia: 855
Cameroon: 237
Canada: 1
Central African Republic: 236
Chad: 235
Chile: 56
China: 86
Colombia: 57
Comoros: 269
Congo: 242
Costa Rica: 506
Côte d'Ivoire: 225
Croatia: 385
Cuba: 53
Cyprus: 357
Czech Republic: 420
Democratic Republic of the Congo: 243
Denmark: 45
Djibouti: 253
Dominica: 1
Dominican Republic: 1
East Timor: 670
Ecuador: 593
Egypt: 20
El Salvador: 503
Equatorial Guinea: 240
Eritrea: 291
Estonia: 372
Eswatini: 268
Ethiopia: 251
Fiji: 679
Finland: 358
France: 33
Gabon: 241
Gambia: 220
Georgia: 995
Germany: 49
Ghana: 233
Greece: 30
Greenland: 299
Grenada: 1
Guatemala: 502
Guinea: 224
Guinea-Bissau: 245
Guyana: 592
Haiti: 509
Honduras: 504
Hong Kong: 852
Hungary: 36
Iceland: 354
India: 91
Indonesia: 62
Iran: 98
Iraq: 964
Ireland: 353
Israel: 972
Italy: 39
Jamaica: 1
Japan: 81
Jordan: 962
Kazakhstan: 7
Kenya: 254
Kiribati: 686
Kosovo: 383
Kuwait: 965
Kyrgyzstan: 996
Laos: 856
Latvia: 371
Lebanon: 961
Lesotho: 266
Liberia: 231
Libya: 218
Liechtenstein: 423
Lithuania: 370
Luxembourg: 352
Macao: 853
Madagascar: 261
Malawi: 265
Malaysia: 60
Maldives: 960
Mali: 223
Malta: 356
Marshall Islands: 692
Mauritania: 222
Mauritius: 230
Mexico: 52
Micronesia: 691
Moldova: 373
Monaco: 377
Mongolia: 976
Montenegro: 382
Morocco: 212
Mozambique: 258
Myanmar: 95
Namibia: 264
Nauru: 674
Nepal: 977
Netherlands: 31
New Zealand: 64
Nicaragua: 505
Niger: 227
Nigeria: 234
North Korea: 850
North Macedonia: 389
Norway: 47
Oman: 968
Pakistan: 92
Palau: 680
Palestine: 970
Panama: 507
Papua New Guinea: 675
Paraguay: 595
Peru: 51
Philippines: 63
Poland: 48
Portugal: 351
Puerto Rico: 1
Qatar: 974
Romania: 40
Russia: 7
Rwanda: 250
Saint Kitts and Nevis: 1
Saint Lucia: 1
Saint Vincent and the Grenadines: 1
Samoa: 685
San Marino: 378
São Tomé and Príncipe: 239
Saudi Arabia: 966
Senegal: 221
Serbia: 381
Seychelles: 248
Sierra Leone: 232
Singapore: 65
Slovakia: 421
Slovenia: 386
Solomon Islands: 677
Somalia: 252
South Africa: 27
South Korea: 82
South Sudan: 211
Spain: 34
Sri Lanka: 94
Sudan: 249
Suriname: 597
Sweden: 46
Switzerland: 41
Syria: 963
Taiwan: 886
Tajikistan: 992
Tanzania: 255
Thailand: 66
Togo: 228
Tonga: 676
Trinidad and Tobago: 1
Tunisia: 216
Turkey: 90
Turkmenistan: 993
Tuvalu: 688
Uganda: 256
UK: 44
Ukraine: 380
United Arab Emirates: 971
United Kingdom: 44
United States: 1
Uruguay: 598
USA: 1
Uzbekistan: 998
Vanuatu: 678
Vatican City: 379
Venezuela: 58
Vietnam: 84
Yemen: 967
Zambia: 260
Zimbabwe: 263
"""


@lru_cache(maxsize=1)
def calling_codes() -> dict[str, str]:
    """Case-folded country name -> calling code digits."""
    codes = {}
    for line in CALLING_CODES_TEXT.strip().splitlines():
        name, code = line.rsplit(":", 1)
        codes[name.strip().lower()] = code.strip()
    return codes


def dialling_code(country: Column | str) -> Column:
    """Calling code of a country name, trimmed and case-folded; null if unknown.

    A second name in brackets is ignored, as in "Myanmar (Burma)".

    The lookup is a literal map inside the expression, so it runs in generated
    code on the executors with no join.
    """
    c = F.col(country) if isinstance(country, str) else country
    pairs = []
    for name, code in calling_codes().items():
        pairs += [F.lit(name), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), F.lower(F.trim(F.regexp_replace(c, r"\([^)]*\)\s*$", ""))))


def to_e164(phone: Column | str, code: Column | None, as_written: bool = False) -> Column:
    """'+', the calling code and the national digits without leading zeros.

    The code is not repeated when the digits already start with it.  Null when
    the phone has no digit or the code is null.

    ``as_written=True`` reproduces the older rule instead, for comparing
    results: only the first run of non-digits is removed (after any leading
    digits), leading zeros are dropped and '+' is prefixed; the country code
    is never added and a null phone gives '+'.
    """
    p = F.col(phone) if isinstance(phone, str) else phone
    if as_written:
        first_run_removed = F.regexp_replace(p, r"^([0-9]*)[^0-9]+", "$1")
        return F.concat_ws("", F.lit("+"), F.ltrim(first_run_removed, F.lit("0")))
    digits = F.regexp_replace(p, r"[^0-9]", "")
    national = F.regexp_replace(digits, r"^0+", "")
    return (
        F.when(p.isNull() | code.isNull() | (F.length(digits) == 0), F.lit(None).cast("string"))
        .when(F.startswith(national, code), F.concat(F.lit("+"), national))
        .otherwise(F.concat(F.lit("+"), code, national))
    )
