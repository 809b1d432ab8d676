WITH {{latest}}
FROM amended
