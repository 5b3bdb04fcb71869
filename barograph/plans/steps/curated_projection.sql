{{temperature_rows}}
