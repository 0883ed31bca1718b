"""Straightforward pandas versions of the listing rules, used as independent checks."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

from staylens import presets

_DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse_number(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    s = str(v).replace("%", "").strip()
    if not _DEC.match(s):
        return None
    x = float(s)
    return None if math.isinf(x) else x


def url_id(u):
    i = u.find("/rooms/")
    if i < 0:
        return None
    m = re.match(r"[0-9]+", u[i + 7:])
    if not m or int(m.group()) >= 2**63:
        return None
    return int(m.group())


def merged(bulk: pd.DataFrame, crawl: pd.DataFrame) -> pd.DataFrame:
    b = bulk.copy()
    b["price"] = np.exp(b["log_price"])
    b["review_scores_rating"] = b["review_scores_rating"] / 20
    c = pd.DataFrame({"id": [url_id(u) for u in crawl["listing_url"]]})
    for a, bcol in [("property_type", "property_type"), ("room_type", "room_type"), ("amenities", "amenities"),
                    ("accommodates", "guests"), ("bathrooms", "bathrooms"), ("city", "city"),
                    ("latitude", "latitude"), ("longitude", "longitude"), ("neighbourhood", "neighbourhood"),
                    ("number_of_reviews", "review_count"), ("review_scores_rating", "rating"),
                    ("bedrooms", "bedrooms"), ("beds", "beds"), ("price", "price_per_night")]:
        c[a] = crawl[bcol].values
    c["host_identity_verified"] = crawl["host_identity_verified"].map({True: "True", False: "False"}).values
    c["host_response_rate"] = [None if pd.isna(v) else str(int(v)) for v in crawl["host_response_rate"]]
    out = pd.concat([b[presets.MERGED_COLUMNS], c[presets.MERGED_COLUMNS]], ignore_index=True)
    for col in ["accommodates", "bathrooms", "latitude", "longitude", "number_of_reviews",
                "review_scores_rating", "bedrooms", "beds", "price"]:
        out[col] = out[col].astype("float64")
    return out


def room_type(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    t = v.strip()
    low = t.lower()
    if low.startswith("entire"):
        return presets.ENTIRE_HOME
    if "private" in low:
        return presets.PRIVATE_ROOM
    if "shared" in low:
        return presets.SHARED_ROOM
    if low == "room":
        return presets.PRIVATE_ROOM
    return t


def cleaned(m: pd.DataFrame) -> pd.DataFrame:
    df = m.copy()
    df["city"] = [presets.CITY_ALIASES.get(v, v) if isinstance(v, str) else v for v in df["city"]]
    df["room_type"] = [room_type(v) for v in df["room_type"]]
    df["host_identity_verified"] = [False if v in ("f", "False", "0") else True for v in df["host_identity_verified"]]
    df["host_response_rate"] = [parse_number(v) for v in df["host_response_rate"]]
    df["host_response_rate"] = df["host_response_rate"].astype("float64")
    df = df.dropna(subset=["price", "city", "property_type"])
    counts = df["room_type"].dropna().value_counts()
    mode = sorted(counts[counts == counts.max()].index)[0] if len(counts) else "Unknown"
    df["room_type"] = df["room_type"].fillna(mode)
    for c in presets.IMPUTE_MEDIAN_COLUMNS:
        gm = df.groupby("room_type")[c].transform("median")
        df[c] = df[c].fillna(gm)
        df[c] = df[c].fillna(df[c].median())
    df["has_response_rate"] = df["host_response_rate"].notna().astype(int)
    df["host_response_rate"] = df["host_response_rate"].fillna(df["host_response_rate"].median())
    df = df.dropna(subset=["review_scores_rating"])
    df["neighbourhood"] = df["neighbourhood"].fillna("Unknown")
    df = df.dropna(subset=["latitude", "longitude"])
    df["price"] = df["price"].clip(10, 10000)
    for c in presets.CAP_COLUMNS:
        q1, q3 = df[c].quantile(0.25), df[c].quantile(0.75)
        iqr = q3 - q1
        if iqr < 0.01:
            continue
        df[c] = df[c].clip(q1 - 1.5 * iqr, q3 + 1.5 * iqr)
    return df.reset_index(drop=True)


def amenity_count(a) -> int:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return 0
    body = re.sub(r"^[{}]+|[{}]+$", "", a)
    return sum(1 for piece in body.split(",") if piece.strip() != "")


def engineered(c: pd.DataFrame) -> pd.DataFrame:
    f = c.copy()
    f["amenity_count"] = [amenity_count(a) for a in f["amenities"]]
    f["price_per_bed"] = np.where(f["beds"] > 0, f["price"] / f["beds"], f["price"])
    f["price_per_guest"] = np.where(f["accommodates"] > 0, f["price"] / f["accommodates"], f["price"])
    f["is_entire_home"] = (f["room_type"] == presets.ENTIRE_HOME).astype(int)
    f["listing_density"] = f.groupby("neighbourhood")["id"].transform("size")
    for g, out in [("room_type", "price_relative_to_room_type"), ("city", "price_relative_to_city")]:
        med = f.groupby(g)["price"].transform("median")
        std = f.groupby(g)["price"].transform("std").fillna(1.0).replace(0.0, 1.0)
        f[out] = (f["price"] - med) / std
    f["log_price"] = np.log1p(f["price"])
    f["log_number_of_reviews"] = np.log1p(f["number_of_reviews"])
    return f
