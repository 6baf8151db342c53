list_transform(y, lambda value: if(isfinite(value), value, NULL))
