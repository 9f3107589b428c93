-- Install labels with comma thousands separators.
SELECT app_id, fetched_at, installs, replace(installs, '.', ',') AS installs_label
FROM app_info
