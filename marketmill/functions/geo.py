"""Distances between coordinates."""

EARTH_RADIUS_KM = 6371


def great_circle_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> str:
    """Compute the haversine distance in km between two points given in degrees; null if any coordinate is null."""
    lat_term = f"pow(sin(radians({to_lat} - {from_lat}) / 2), 2)"
    lng_term = f"cos(radians({from_lat})) * cos(radians({to_lat})) * pow(sin(radians({to_lng} - {from_lng}) / 2), 2)"
    return (
        f"2 * {EARTH_RADIUS_KM} * nanvl(asin(sqrt({lat_term} + {lng_term})), pi() / 2)"
    )
