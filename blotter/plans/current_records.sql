SELECT id, case_number, date, block, offense_code, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, updated_on, latitude, longitude, location, loaded_at FROM incident_records WHERE id IS DISTINCT FROM 'ID'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, id DESC NULLS LAST, case_number DESC NULLS LAST, date DESC NULLS LAST, block DESC NULLS LAST, offense_code DESC NULLS LAST, primary_type DESC NULLS LAST, description DESC NULLS LAST, location_description DESC NULLS LAST, arrest DESC NULLS LAST, domestic DESC NULLS LAST, beat DESC NULLS LAST, district DESC NULLS LAST, ward DESC NULLS LAST, community_area DESC NULLS LAST, fbi_code DESC NULLS LAST, x_coordinate DESC NULLS LAST, y_coordinate DESC NULLS LAST, updated_on DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, location DESC NULLS LAST, loaded_at DESC NULLS LAST) = 1
