SELECT defect_id, defect_code, parent_defect_id, parent_code, CAST(hierarchy_level AS INTEGER) AS hierarchy_level,
       is_leaf, description, severity, category
FROM dim_defect_type
