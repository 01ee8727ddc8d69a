SELECT range_id, start_utc, end_utc,
    url || coalesce('?' || nullif(replace(array_to_string(list_transform(
        params, lambda param: url_encode(param.name) || '=' || url_encode(param.value)
    ), '&'), '%20', '+'), ''), '') AS url
FROM ${bounded_requests}
