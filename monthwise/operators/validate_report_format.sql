-- uses: current_matrix
-- Required columns without any value, and key services no line names exactly, per current CSV report.
SELECT source,
       list_filter(['service','janvier','fevrier','mars','avril','mai','juin','juillet','aout','septem','octob','novem','decem','totaux'],
                   lambda c, i: NOT present[i]) AS missing_columns,
       list_filter(['Nombre de consultants', 'Nombre de consultations'], lambda c, i: NOT keys[i]) AS missing_key_services,
       len(list_filter(present, lambda x: NOT x)) = 0 AS valid
FROM (
    SELECT source,
           [bool_or(service IS NOT NULL), bool_or(janvier IS NOT NULL), bool_or(fevrier IS NOT NULL),
            bool_or(mars IS NOT NULL), bool_or(avril IS NOT NULL), bool_or(mai IS NOT NULL),
            bool_or(juin IS NOT NULL), bool_or(juillet IS NOT NULL), bool_or(aout IS NOT NULL),
            bool_or(septem IS NOT NULL), bool_or(octob IS NOT NULL), bool_or(novem IS NOT NULL),
            bool_or(decem IS NOT NULL), bool_or(totaux IS NOT NULL)] AS present,
           [coalesce(bool_or(service = 'Nombre de consultants'), false),
            coalesce(bool_or(service = 'Nombre de consultations'), false)] AS keys
    FROM current_matrix
    GROUP BY source
)
