latitude, longitude, temperature_2m, relative_humidity_2m, precipitation,
wind_speed_10m, wind_direction_10m, pressure_msl
